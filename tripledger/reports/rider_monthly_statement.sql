WITH trips AS (SELECT * FROM ($cleaned_trips) WHERE rider_id IS NOT NULL AND dt_refe IS NOT NULL),
months AS (
    SELECT
        rider_id,
        month_start,
        count(*) AS trips,
        count(DISTINCT dt_refe) AS active_days,
        CAST(coalesce(sum(distance) FILTER (category = 'Negocio'), 0) AS DECIMAL(20, 1))
            AS business_distance,
        CAST(coalesce(sum(distance) FILTER (category = 'Pessoal'), 0) AS DECIMAL(20, 1))
            AS personal_distance,
        count(*) FILTER (category = 'Negocio' AND coalesce(purpose, '') = '') AS unexplained_trips
    FROM trips
    GROUP BY rider_id, month_start
),
purposes AS (
    SELECT rider_id, month_start, purpose AS main_purpose
    FROM trips
    WHERE purpose <> ''
    GROUP BY rider_id, month_start, purpose
    QUALIFY row_number() OVER (PARTITION BY rider_id, month_start ORDER BY count(*) DESC, purpose) = 1
)
SELECT
    *,
    CAST(sum(business_distance) OVER (
        PARTITION BY rider_id, year(month_start) ORDER BY month_start
    ) AS DECIMAL(20, 1)) AS business_distance_ytd
FROM months LEFT JOIN purposes USING (rider_id, month_start)
