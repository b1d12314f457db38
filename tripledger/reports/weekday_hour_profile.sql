WITH used AS (
    SELECT
        isodow(dt_refe) AS weekday_no,
        hour(started_at) AS start_hour,
        $summary_metrics,
        count(DISTINCT dt_refe) AS active_days
    FROM ($cleaned_trips)
    GROUP BY weekday_no, start_hour
),
slots AS (
    SELECT CAST(day AS INTEGER) AS weekday_no, CAST(unnest(range(24)) AS INTEGER) AS start_hour
    FROM range(1, 8) AS days (day)
)
SELECT
    slots.*,
    coalesce(COLUMNS(['qt_corr', 'qt_corr_neg', 'qt_corr_pes']), 0),
    vl_max_dist,
    vl_min_dist,
    vl_avg_dist,
    coalesce(COLUMNS(['qt_corr_reuni', 'qt_corr_nao_reuni', 'active_days']), 0)
FROM slots LEFT JOIN used USING (weekday_no, start_hour)
