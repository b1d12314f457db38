-- Select-list entries: a day's metrics in the silver types.
dt_refe,
CAST(qt_corr AS INTEGER) AS qt_corr,
CAST(qt_corr_neg AS INTEGER) AS qt_corr_neg,
CAST(qt_corr_pes AS INTEGER) AS qt_corr_pes,
vl_max_dist,
vl_min_dist,
vl_avg_dist,
CAST(qt_corr_reuni AS INTEGER) AS qt_corr_reuni,
CAST(qt_corr_nao_reuni AS INTEGER) AS qt_corr_nao_reuni
