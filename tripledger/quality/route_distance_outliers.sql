WITH trips AS (
    SELECT trip_id, local_inicio, local_fim, distance
    FROM ($cleaned_trips)
    WHERE routed AND distance IS NOT NULL
),
medians AS (
    SELECT
        local_inicio,
        local_fim,
        count(*) AS route_trips,
        list_sort(list(distance))[(count(*) + 1) // 2] AS route_median
    FROM trips
    GROUP BY ALL
),
gaps AS (SELECT *, abs(distance - route_median) AS gap FROM trips NATURAL JOIN medians),
spreads AS (
    SELECT local_inicio, local_fim, list_sort(list(gap))[(count(*) + 1) // 2] AS route_spread
    FROM gaps
    GROUP BY ALL
)
SELECT trip_id, local_inicio, local_fim, distance, route_trips, route_median, route_spread
FROM gaps NATURAL JOIN spreads
WHERE route_trips >= 5 AND gap > 1 AND gap > 5 * route_spread
