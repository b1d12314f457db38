SELECT $silver_columns
FROM (
    SELECT dt_refe, $summary_metrics
    FROM (SELECT $cleaned_values FROM ($apply_trip_edits))
    GROUP BY dt_refe
)
