WITH sources AS (
    SELECT * EXCLUDE (office_id, lost_values)
    FROM ($conform_daily_rows)
    WHERE COLUMNS(*) IS NOT NULL AND qt_corr >= 1
    QUALIFY row_number() OVER (
        PARTITION BY office_id, dt_refe
        ORDER BY
            qt_corr DESC, qt_corr_neg DESC, qt_corr_pes DESC, vl_max_dist DESC, vl_min_dist DESC,
            vl_avg_dist DESC, qt_corr_reuni DESC, qt_corr_nao_reuni DESC
    ) = 1
    UNION ALL
    SELECT * FROM ($daily_summary) WHERE dt_refe IS NOT NULL
)
SELECT
    dt_refe,
    count(*) AS source_rows,
    CAST(sum(qt_corr) AS BIGINT) AS qt_corr,
    CAST(sum(qt_corr_neg) AS BIGINT) AS qt_corr_neg,
    CAST(sum(qt_corr_pes) AS BIGINT) AS qt_corr_pes,
    max(vl_max_dist) AS vl_max_dist,
    min(vl_min_dist) AS vl_min_dist,
    CAST(round(round(
        CAST(
            sum(CAST(vl_avg_dist * 10 AS HUGEINT) * qt_corr) * 100000
                // sum(qt_corr) FILTER (vl_avg_dist IS NOT NULL) AS BIGINT
        ) * 0.000001,
    5), 1) AS DECIMAL(10, 1)) AS vl_avg_dist,
    CAST(sum(qt_corr_reuni) AS BIGINT) AS qt_corr_reuni,
    CAST(sum(qt_corr_nao_reuni) AS BIGINT) AS qt_corr_nao_reuni
FROM sources
GROUP BY dt_refe
