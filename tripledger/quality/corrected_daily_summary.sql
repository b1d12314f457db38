WITH rewritten AS (SELECT categoria, proposito, $rewritten_values FROM ($apply_trip_edits)),
respelled AS (
    SELECT
        dt_refe,
        distance,
        CASE regexp_replace(lower(strip_accents(categoria)), '[^a-z0-9]', '', 'g')
            WHEN 'negocio' THEN 'Negocio'
            WHEN 'pessoal' THEN 'Pessoal'
        END AS category,
        CASE regexp_replace(lower(strip_accents(proposito)), '[^a-z0-9]', '', 'g')
            WHEN 'reuniao' THEN 'Reunião'
            ELSE proposito
        END AS purpose
    FROM (SELECT categoria, proposito, $cleaned_values FROM rewritten)
)
SELECT dt_refe, $summary_metrics FROM respelled GROUP BY dt_refe
