WITH ranked AS (
    SELECT
        month_start,
        CAST(row_number() OVER (
            PARTITION BY month_start ORDER BY count(*) DESC, local_inicio, local_fim
        ) AS INTEGER) AS route_rank,
        local_inicio,
        local_fim,
        count(*) AS trips,
        CAST(sum(distance) AS DECIMAL(20, 1)) AS total_distance
    FROM ($cleaned_trips)
    WHERE routed AND dt_refe IS NOT NULL
    GROUP BY month_start, local_inicio, local_fim
)
SELECT ranked.*, earlier.route_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.local_inicio = ranked.local_inicio
    AND earlier.local_fim = ranked.local_fim
    AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.route_rank <= 10
