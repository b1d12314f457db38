WITH trips AS ($cleaned_trips),
accepted AS (
    SELECT * FROM trips WHERE upload_id NOT IN (SELECT upload_id FROM trips WHERE malformed)
)
SELECT $silver_columns
FROM (SELECT dt_refe, $summary_metrics FROM accepted GROUP BY dt_refe)
