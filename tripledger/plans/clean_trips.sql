SELECT
    trip_id,
    regexp_replace(data_inicio, ' (\d):', ' 0\1:', 'g') AS data_inicio,
    category AS categoria,
    local_inicio,
    local_fim,
    purpose AS proposito,
    distance AS distancia,
    dt_refe
FROM ($cleaned_trips)
