-- Select-list entries: the cleaned values of a raw trip.
CASE
    WHEN regexp_full_match(data_inicio, '\d\d-\d\d-\d{4} ([01]?\d|2[0-3]):[0-5]\d')
        AND data_inicio[7:10] <> '0000'
    THEN try_strptime(data_inicio, '%m-%d-%Y %H:%M')
END AS started_at,
CAST(started_at AS DATE) AS dt_refe,
CASE
    WHEN regexp_full_match(distancia, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
        AND abs(try_cast(distancia AS DECIMAL(38, 12))) < 999999999.95
    THEN CAST(round(try_cast(distancia AS DECIMAL(38, 12)), 1) AS DECIMAL(10, 1))
END AS distance,
trim(categoria, ' ') AS category,
trim(proposito, ' ') AS purpose
