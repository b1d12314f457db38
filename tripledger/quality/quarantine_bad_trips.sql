SELECT
    trip_id, upload_id, data_inicio, categoria, distancia,
    concat_ws(
        ',',
        CASE
            WHEN data_inicio IS NULL THEN 'start_missing'
            WHEN started_at IS NULL THEN 'start_unreadable'
            WHEN started_at > loaded_at THEN 'start_in_future'
        END,
        CASE
            WHEN distancia IS NULL THEN 'distance_missing'
            WHEN distance IS NULL THEN 'distance_unreadable'
            WHEN distance <= 0 THEN 'distance_not_positive'
        END,
        CASE WHEN coalesce(category, '') NOT IN ('Negocio', 'Pessoal') THEN 'category_unknown' END
    ) AS reasons
FROM ($cleaned_trips)
WHERE reasons <> ''
