SELECT
    trip_id, dt_refe, category AS categoria, distance, rate_id, rate,
    CAST(round(distance * rate, 2) AS DECIMAL(16, 2)) AS amount
FROM (SELECT trip_id, $cleaned_values FROM ($latest_trip_versions))
LEFT JOIN mileage_rates ON mileage_rates.categoria = category AND valid_from <= dt_refe
WHERE dt_refe IS NOT NULL AND distance > 0
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY valid_from DESC, rate_id DESC) = 1
