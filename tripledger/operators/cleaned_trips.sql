-- Every raw trip with its cleaned values beside the raw ones.
SELECT
    *,
    $cleaned_values,
    CASE
        WHEN regexp_full_match(data_fim, '\d\d-\d\d-\d{4} ([01]?\d|2[0-3]):[0-5]\d')
            AND data_fim[7:10] <> '0000'
        THEN try_strptime(data_fim, '%m-%d-%Y %H:%M')
    END AS ended_at,
    CAST(date_trunc('month', dt_refe) AS DATE) AS month_start,
    coalesce(local_inicio <> '' AND local_fim <> '', false) AS routed,
    (data_inicio IS NOT NULL AND started_at IS NULL)
        OR (distancia IS NOT NULL AND distance IS NULL) AS malformed
FROM trips_raw
