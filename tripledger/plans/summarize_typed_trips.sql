WITH trips AS (
    SELECT
        *,
        CASE WHEN isfinite(distancia) THEN CAST(CAST(distancia AS VARCHAR) AS DECIMAL(38, 18)) END AS km
    FROM typed_trips
)
SELECT
    dt_refe,
    count(*) AS qt_corr,
    count(*) FILTER (categoria = 'Negocio') AS qt_corr_neg,
    count(*) FILTER (categoria = 'Pessoal') AS qt_corr_pes,
    CAST(round(max(km), 1) AS DOUBLE) AS vl_max_dist,
    CAST(round(min(km), 1) AS DOUBLE) AS vl_min_dist,
    CAST(round(CAST(avg(km) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS vl_avg_dist,
    count(*) FILTER (proposito = 'Reunião') AS qt_corr_reuni,
    count(*) FILTER (proposito <> 'Reunião') AS qt_corr_nao_reuni
FROM trips
GROUP BY dt_refe
