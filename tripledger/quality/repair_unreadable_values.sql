WITH rewritten AS (
    SELECT
        trip_id, categoria, proposito, data_inicio AS raw_start, distancia AS raw_distance,
        $rewritten_values
    FROM ($cleaned_trips)
    WHERE malformed
)
SELECT
    trip_id,
    raw_start AS data_inicio,
    raw_distance AS distancia,
    started_at,
    distance,
    (raw_start IS NULL OR started_at IS NOT NULL)
        AND (raw_distance IS NULL OR distance IS NOT NULL) AS repaired
FROM (SELECT trip_id, raw_start, raw_distance, $cleaned_values FROM rewritten)
