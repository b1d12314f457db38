-- Select-list entries: the eight metrics of a group of cleaned trips.
count(*) AS qt_corr,
count(*) FILTER (category = 'Negocio') AS qt_corr_neg,
count(*) FILTER (category = 'Pessoal') AS qt_corr_pes,
max(distance) AS vl_max_dist,
min(distance) AS vl_min_dist,
CAST(
    round(round(
        CAST(CAST(sum(distance) * 10 AS HUGEINT) * 100000 // count(distance) AS BIGINT) * 0.000001,
    5), 1) AS DECIMAL(10, 1)
) AS vl_avg_dist,
count(*) FILTER (purpose = 'Reunião') AS qt_corr_reuni,
count(*) FILTER (purpose <> 'Reunião') AS qt_corr_nao_reuni
