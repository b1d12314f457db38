WITH days AS (
    SELECT
        office_id,
        dt_refe,
        CAST(COLUMNS('^qt_') AS HUGEINT),
        CASE WHEN isfinite(vl_max_dist) THEN vl_max_dist END AS longest,
        CASE WHEN isfinite(vl_min_dist) THEN vl_min_dist END AS shortest,
        CASE WHEN isfinite(vl_avg_dist) THEN vl_avg_dist END AS mean,
        [
            qt_corr, qt_corr_neg, qt_corr_pes, qt_corr_reuni, qt_corr_nao_reuni,
            longest, shortest, mean
        ] AS figures
    FROM legacy_days
)
SELECT
    office_id,
    count(*) AS total_rows,
    count(*) FILTER (dt_refe IS NULL OR list_count(figures) < 8) AS incomplete_rows,
    count(*) FILTER (list_min(figures) < 0) AS negative_rows,
    count(*) FILTER (qt_corr_neg + qt_corr_pes > qt_corr) AS category_excess_rows,
    count(*) FILTER (qt_corr_reuni + qt_corr_nao_reuni > qt_corr) AS purpose_excess_rows,
    count(*) FILTER (shortest > mean OR shortest > longest OR mean > longest) AS distance_order_rows,
    count(dt_refe) - count(DISTINCT dt_refe) AS repeated_day_rows,
    incomplete_rows + negative_rows + category_excess_rows + purpose_excess_rows
        + distance_order_rows + repeated_day_rows = 0 AS passed
FROM days
GROUP BY office_id
