WITH old_days AS (
    SELECT dt_refe, $summary_metrics
    FROM (SELECT $cleaned_values FROM ($latest_trip_versions))
    GROUP BY dt_refe
),
new_days AS (
    SELECT dt_refe, $summary_metrics
    FROM (SELECT $cleaned_values FROM ($apply_trip_edits))
    GROUP BY dt_refe
)
SELECT * FROM ($differing_figures)
