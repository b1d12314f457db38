SELECT
    ['both', 'categoria', 'proposito', 'none'][grouping(category, purpose) + 1] AS grouped_by,
    category AS categoria,
    purpose AS proposito,
    count(*) AS trips,
    count(DISTINCT rider_id) AS riders,
    CAST(sum(distance) AS DECIMAL(20, 1)) AS total_distance,
    count(*) / (SELECT nullif(count(*), 0) FROM trips_raw) AS trip_share
FROM ($cleaned_trips)
GROUP BY CUBE (category, purpose)
