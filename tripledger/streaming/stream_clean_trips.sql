SELECT
    trip_id,
    upload_id,
    strftime(started_at, '%m-%d-%Y %H:%M') AS data_inicio,
    category AS categoria,
    local_inicio,
    local_fim,
    purpose AS proposito,
    distance AS distancia,
    dt_refe
FROM ($cleaned_trips)
WHERE NOT malformed
