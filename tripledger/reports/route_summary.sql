WITH routes AS (
    SELECT local_inicio, local_fim, $summary_metrics, count(DISTINCT dt_refe) AS active_days
    FROM ($cleaned_trips)
    WHERE routed
    GROUP BY local_inicio, local_fim
)
SELECT routes.*, coalesce(back.qt_corr, 0) AS return_trips
FROM routes
LEFT JOIN routes AS back
    ON back.local_inicio = routes.local_fim AND back.local_fim = routes.local_inicio
