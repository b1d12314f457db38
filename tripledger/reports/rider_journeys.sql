WITH legs AS (
    SELECT
        rider_id, started_at, ended_at, local_inicio, local_fim,
        max(distance) AS distance,
        row_number() OVER (
            PARTITION BY rider_id
            ORDER BY started_at, ended_at, trip_id, local_inicio NULLS FIRST, local_fim NULLS FIRST
        ) AS leg_no
    FROM ($cleaned_trips)
    WHERE rider_id IS NOT NULL AND ended_at > started_at
    GROUP BY rider_id, started_at, ended_at, trip_id, local_inicio, local_fim
),
marked AS (
    SELECT
        *,
        local_inicio <> ''
            AND local_inicio = lag(local_fim) OVER rider
            AND date_diff('minute', lag(ended_at) OVER rider, started_at) BETWEEN 0 AND 120 AS continues
    FROM legs
    WINDOW rider AS (PARTITION BY rider_id ORDER BY leg_no)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY rider_id ORDER BY leg_no)
            AS journey_no
    FROM marked
)
SELECT
    rider_id,
    journey_no,
    first(started_at ORDER BY leg_no) AS started_at,
    last(ended_at ORDER BY leg_no) AS ended_at,
    count(*) AS legs,
    CAST(sum(distance) AS DECIMAL(20, 1)) AS total_distance,
    coalesce(
        nullif(first(local_inicio ORDER BY leg_no), '') = last(local_fim ORDER BY leg_no), false
    ) AS round_trip
FROM numbered
GROUP BY rider_id, journey_no
