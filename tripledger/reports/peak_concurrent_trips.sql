WITH trips AS (SELECT * FROM ($cleaned_trips) WHERE ended_at > started_at),
events AS (
    SELECT started_at AS moment, 1 AS change FROM trips
    UNION ALL
    SELECT ended_at, -1 FROM trips
),
levels AS (SELECT *, sum(change) OVER (ORDER BY moment) AS under_way FROM events)
SELECT
    CAST(moment AS DATE) AS dt_refe,
    count(*) AS started_trips,
    CAST(max(under_way) AS BIGINT) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY dt_refe
