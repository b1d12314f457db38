SELECT
    trip_id, upload_id, loaded_at,
    data_inicio, categoria, local_inicio, local_fim, proposito, distancia,
    count(*) OVER (PARTITION BY trip_id) AS copies
FROM trips_raw
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY
        loaded_at DESC, upload_id DESC, data_inicio DESC NULLS LAST, categoria DESC NULLS LAST,
        local_inicio DESC NULLS LAST, local_fim DESC NULLS LAST, proposito DESC NULLS LAST,
        distancia DESC NULLS LAST
) = 1
