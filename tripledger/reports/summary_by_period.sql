WITH trips AS ($cleaned_trips)
SELECT period_kind, CAST(date_trunc(period_kind, dt_refe) AS DATE) AS period_start, $summary_metrics
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period_kind FROM trips)
WHERE dt_refe IS NOT NULL
GROUP BY period_kind, period_start
UNION ALL
SELECT 'all', NULL, $summary_metrics
FROM trips
