WITH trips AS (
    SELECT dt_refe, CAST(loaded_at AS DATE) AS load_date, load_date - dt_refe AS lag_days
    FROM ($cleaned_trips)
)
SELECT
    load_date,
    count(*) AS loaded_rows,
    count(*) FILTER (dt_refe IS NULL) AS undated_rows,
    count(*) FILTER (lag_days < 0) AS future_rows,
    count(*) FILTER (lag_days BETWEEN 0 AND 3) AS on_time_rows,
    count(*) FILTER (lag_days > 3) AS late_rows,
    count(DISTINCT dt_refe) FILTER (lag_days > 3) AS days_reopened,
    CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM trips
GROUP BY load_date
