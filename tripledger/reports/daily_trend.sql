WITH days AS (
    SELECT dt_refe AS day, count(*) AS n, sum(distance) AS km
    FROM ($cleaned_trips)
    WHERE dt_refe IS NOT NULL
    GROUP BY dt_refe
),
dates AS (
    SELECT DISTINCT
        CAST(unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY)) AS DATE)
            AS dt_refe
    FROM days
)
SELECT
    dt_refe,
    coalesce((SELECT n FROM days WHERE day = dt_refe), 0) AS trips,
    CAST(coalesce((SELECT km FROM days WHERE day = dt_refe), 0) AS DECIMAL(20, 1)) AS total_distance,
    coalesce((SELECT sum(n) FROM days WHERE day BETWEEN dt_refe - 6 AND dt_refe), 0) / 7
        AS trips_7d_avg,
    coalesce((SELECT n FROM days WHERE day = dt_refe), 0)
        - coalesce((SELECT n FROM days WHERE day = dt_refe - 7), 0) AS week_change,
    CAST(coalesce(
        (SELECT sum(km) FROM days WHERE year(day) = year(dt_refe) AND day <= dt_refe), 0
    ) AS DECIMAL(20, 1)) AS distance_ytd
FROM dates
