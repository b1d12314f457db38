WITH trips AS ($cleaned_trips),
ends AS (
    SELECT local_inicio AS place, dt_refe, false AS arriving FROM trips
    UNION ALL
    SELECT local_fim, dt_refe, true FROM trips
),
days AS (
    SELECT
        place,
        dt_refe,
        count(*) FILTER (NOT arriving) AS departures,
        count(*) FILTER (arriving) AS arrivals,
        arrivals - departures AS net_arrivals
    FROM ends
    WHERE place <> '' AND dt_refe IS NOT NULL
    GROUP BY place, dt_refe
)
SELECT *, CAST(sum(net_arrivals) OVER (PARTITION BY place ORDER BY dt_refe) AS BIGINT) AS running_net
FROM days
