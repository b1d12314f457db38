WITH loaded AS (
    SELECT upload_id, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
    FROM trips_raw
    GROUP BY upload_id
)
SELECT
    upload_id,
    channel,
    declared_rows,
    coalesce(n_rows, 0) AS loaded_rows,
    coalesce(n_trips, 0) AS loaded_trips,
    loaded_rows - declared_rows AS row_gap,
    CASE
        WHEN uploads.upload_id IS NULL THEN 'unregistered'
        WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN row_gap = 0 THEN 'complete'
        WHEN loaded_rows = 0 THEN 'not_loaded'
        WHEN row_gap < 0 THEN 'short'
        ELSE 'excess'
    END AS status
FROM uploads FULL JOIN loaded USING (upload_id)
