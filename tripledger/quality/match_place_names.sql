-- Compares all pairs. DuckDB counts edits in bytes, so each character is first given a one-byte
-- code: its place in the alphabet of the listed names, or one shared code if it is in none.
WITH spellings AS (
    SELECT spelling, count(*) AS uses, lower(trim(spelling, ' ')) AS text
    FROM (SELECT unnest([local_inicio, local_fim]) AS spelling FROM trips_raw)
    WHERE spelling IS NOT NULL
    GROUP BY spelling
),
names AS (SELECT place_id, lower(trim(place_name, ' ')) AS text FROM places),
alphabet AS (
    SELECT list(DISTINCT letter) AS letters
    FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM names)
),
coded AS MATERIALIZED (
    SELECT
        text,
        coalesce(array_to_string([
            chr(coalesce(list_position(letters, letter), 127))
            FOR letter IN regexp_extract_all(text, '(?s).')
        ], ''), '') AS code
    FROM (SELECT text FROM spellings UNION SELECT text FROM names), alphabet
),
nearest AS (
    SELECT spelling, place_id, CAST(levenshtein(s.code, n.code) AS INTEGER) AS edit_distance
    FROM (FROM spellings JOIN coded USING (text) WHERE text <> '') s
    JOIN (FROM names JOIN coded USING (text)) n
        ON length(s.code) BETWEEN length(n.code) - 2 AND length(n.code) + 2
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edit_distance, place_id) = 1
)
SELECT spelling, uses, place_id, edit_distance
FROM spellings LEFT JOIN nearest USING (spelling)
