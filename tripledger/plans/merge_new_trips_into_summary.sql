SELECT $silver_columns, change_kind
FROM (
    SELECT
        dt_refe,
        $summary_metrics,
        CASE
            WHEN max(loaded_at) < TIMESTAMP '2025-06-01' THEN 'kept'
            WHEN min(loaded_at) >= TIMESTAMP '2025-06-01' THEN 'inserted'
            ELSE 'updated'
        END AS change_kind
    FROM ($cleaned_trips)
    GROUP BY dt_refe
)
