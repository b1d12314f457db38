-- Select-list entries: a raw trip's start and distance, rewritten in the recording app's format.
regexp_extract(
    replace(trim(regexp_replace(data_inicio, '[ \t]+', ' ', 'g'), ' '), '/', '-'),
    '^(?:(\d\d?)-(\d\d?)-(\d{4})|(\d{4})-(\d\d?)-(\d\d?)) (\d\d?:\d\d)(?::[0-5]\d)?\z',
    ['m1', 'd1', 'y1', 'y2', 'm2', 'd2', 'clock']
) AS parts,
lpad(parts['m1'] || parts['m2'], 2, '0') || '-' || lpad(parts['d1'] || parts['d2'], 2, '0') || '-'
    || parts['y1'] || parts['y2'] || ' ' || parts['clock'] AS data_inicio,
replace(regexp_replace(trim(distancia, ' '), '[kK][mM]\z', ''), ',', '.') AS distancia
