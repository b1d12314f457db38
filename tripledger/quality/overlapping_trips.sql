WITH records AS (
    SELECT DISTINCT rider_id, trip_id, started_at, ended_at
    FROM ($cleaned_trips)
    WHERE rider_id IS NOT NULL AND ended_at > started_at
)
SELECT
    *,
    max(ended_at) OVER (
        PARTITION BY rider_id ORDER BY started_at, ended_at, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until,
    date_diff('minute', started_at, least(ended_at, busy_until)) AS overlap_minutes
FROM records
QUALIFY started_at < busy_until
