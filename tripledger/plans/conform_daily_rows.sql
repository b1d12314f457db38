WITH days AS (
    SELECT
        *,
        regexp_extract(
            trim(dt_refe, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
            '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\z',
            ['y', 'm', 'd']
        ) AS part
    FROM legacy_days
),
typed AS (
    SELECT
        office_id,
        try_cast(
            nullif(part.y, '0000') || '-' || coalesce(nullif(part.m, ''), '1')
                || '-' || coalesce(nullif(part.d, ''), '1') AS DATE
        ) AS dt_refe,
        try_cast(COLUMNS(['qt_corr', 'qt_corr_neg', 'qt_corr_pes']) AS INTEGER),
        try_cast(round(try_cast(CAST(COLUMNS('^vl_') AS VARCHAR) AS DECIMAL(38, 20)), 1)
            AS DECIMAL(10, 1)),
        try_cast(COLUMNS(['qt_corr_reuni', 'qt_corr_nao_reuni']) AS INTEGER),
        list_count([
            days.dt_refe, qt_corr::VARCHAR, qt_corr_neg::VARCHAR, qt_corr_pes::VARCHAR,
            vl_max_dist::VARCHAR, vl_min_dist::VARCHAR, vl_avg_dist::VARCHAR,
            qt_corr_reuni::VARCHAR, qt_corr_nao_reuni::VARCHAR
        ]) AS values_sent
    FROM days
)
SELECT
    * EXCLUDE values_sent,
    CAST(values_sent - list_count([
        year(dt_refe), qt_corr, qt_corr_neg, qt_corr_pes, vl_max_dist, vl_min_dist, vl_avg_dist,
        qt_corr_reuni, qt_corr_nao_reuni
    ]) AS INTEGER) AS lost_values
FROM typed
