SELECT
    channel,
    CAST(date_trunc('month', received_at) AS DATE) AS month_start,
    count(DISTINCT upload_id) AS uploads,
    count(DISTINCT upload_id) FILTER (malformed) AS malformed_uploads,
    count(*) AS loaded_rows,
    count(*) FILTER (malformed) AS malformed_rows,
    count(*) FILTER (CAST(loaded_at AS DATE) - dt_refe > 3) AS late_rows,
    malformed_rows / loaded_rows AS malformed_share
FROM ($cleaned_trips) LEFT JOIN uploads USING (upload_id)
GROUP BY 1, 2
