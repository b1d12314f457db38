WITH marked AS (
    SELECT
        *,
        started_at > lag(started_at) OVER (PARTITION BY rider_id ORDER BY started_at)
            + INTERVAL 180 MINUTE AS after_pause
    FROM ($cleaned_trips)
    WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY rider_id ORDER BY started_at) AS session_no
    FROM marked
)
SELECT
    rider_id,
    min(started_at) AS first_start,
    max(started_at) AS last_start,
    count(*) AS trips,
    CAST(sum(distance) AS DECIMAL(20, 1)) AS total_distance
FROM numbered
GROUP BY rider_id, session_no
