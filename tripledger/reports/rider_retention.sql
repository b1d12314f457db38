WITH active AS (
    SELECT rider_id, month_start, min(month_start) OVER (PARTITION BY rider_id) AS first_month
    FROM ($cleaned_trips)
    WHERE rider_id IS NOT NULL AND dt_refe IS NOT NULL
),
cohorts AS (SELECT first_month, count(DISTINCT rider_id) AS cohort_riders FROM active GROUP BY ALL)
SELECT
    first_month,
    CAST(date_diff('month', first_month, month_start) AS INTEGER) AS months_later,
    cohort_riders,
    count(DISTINCT rider_id) AS active_riders,
    count(*) AS trips,
    active_riders / cohort_riders AS active_share
FROM active JOIN cohorts USING (first_month)
GROUP BY first_month, months_later, cohort_riders
