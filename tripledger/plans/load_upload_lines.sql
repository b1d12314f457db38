WITH lines AS (
    SELECT
        file_id,
        line_no,
        regexp_replace(
            CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END,
            '\r\z', ''
        ) AS line
    FROM upload_lines
),
split AS (
    SELECT
        *,
        regexp_full_match(line || ';', '(("([^"]|"")*"|[^;"]*);)+') AS well_quoted,
        [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
        ] AS fields
    FROM lines
),
headers AS (
    SELECT file_id, [lower(field) FOR field IN fields] AS names
    FROM split
    WHERE line_no = 1 AND well_quoted
),
usable AS (
    SELECT *
    FROM headers
    WHERE list_bool_and([
        len([name FOR name IN names IF name = wanted]) = 1
        FOR wanted IN
            ['data_inicio', 'categoria', 'local_inicio', 'local_fim', 'proposito', 'distancia']
    ])
),
judged AS (
    SELECT
        file_id,
        line_no,
        names,
        CASE
            WHEN names IS NULL THEN 'bad_header'
            WHEN NOT well_quoted THEN 'bad_quotes'
            WHEN len(fields) <> len(names) THEN 'bad_width'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS kept
    FROM split LEFT JOIN usable USING (file_id)
    WHERE line_no <> 1 AND line <> ''
)
SELECT
    file_id,
    line_no,
    status,
    kept[list_position(names, 'data_inicio')] AS data_inicio,
    kept[list_position(names, 'categoria')] AS categoria,
    kept[list_position(names, 'local_inicio')] AS local_inicio,
    kept[list_position(names, 'local_fim')] AS local_fim,
    kept[list_position(names, 'proposito')] AS proposito,
    kept[list_position(names, 'distancia')] AS distancia
FROM judged
