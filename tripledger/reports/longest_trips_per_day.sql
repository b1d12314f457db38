WITH trips AS (
    SELECT dt_refe, trip_id, max(distance) AS distance
    FROM ($cleaned_trips)
    WHERE distance IS NOT NULL
    GROUP BY dt_refe, trip_id
)
SELECT
    dt_refe,
    CAST(row_number() OVER (PARTITION BY dt_refe ORDER BY distance DESC, trip_id) AS INTEGER)
        AS trip_rank,
    trip_id,
    distance,
    CAST(distance AS DOUBLE) / nullif(sum(distance) OVER (PARTITION BY dt_refe), 0) AS share_of_day
FROM trips
QUALIFY trip_rank <= 3
