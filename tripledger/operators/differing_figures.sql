-- The figures on which the daily summaries old_days and new_days disagree.
WITH old_figures AS (UNPIVOT old_days ON COLUMNS(* EXCLUDE dt_refe) INTO NAME metric VALUE figure),
new_figures AS (UNPIVOT new_days ON COLUMNS(* EXCLUDE dt_refe) INTO NAME metric VALUE figure)
SELECT
    coalesce(o.dt_refe, n.dt_refe) AS dt_refe,
    coalesce(o.metric, n.metric) AS metric,
    CAST(o.figure AS DECIMAL(20, 1)) AS old_value,
    CAST(n.figure AS DECIMAL(20, 1)) AS new_value
FROM old_figures o
FULL JOIN new_figures n ON o.dt_refe IS NOT DISTINCT FROM n.dt_refe AND o.metric = n.metric
WHERE o.figure IS DISTINCT FROM n.figure
