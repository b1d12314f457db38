WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTE, started_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM ($cleaned_trips)
    WHERE started_at IS NOT NULL AND local_inicio <> ''
)
SELECT
    local_inicio,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips,
    count(*) FILTER (category = 'Negocio') AS business_trips,
    CAST(sum(distance) AS DECIMAL(20, 1)) AS total_distance
FROM windowed
GROUP BY local_inicio, window_start
