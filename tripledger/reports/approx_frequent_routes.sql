SELECT
    local_inicio,
    local_fim,
    count(*) AS estimated_trips,
    CAST(sum(count(*)) OVER () AS BIGINT) AS routed_trips
FROM trips_raw
WHERE local_inicio <> '' AND local_fim <> ''
GROUP BY local_inicio, local_fim
QUALIFY 1000 * estimated_trips >= routed_trips
