WITH latest AS (
    SELECT *
    FROM ($cleaned_trips)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY
            loaded_at DESC, upload_id DESC, data_inicio DESC NULLS LAST, categoria DESC NULLS LAST,
            local_inicio DESC NULLS LAST, local_fim DESC NULLS LAST, proposito DESC NULLS LAST,
            distancia DESC NULLS LAST, rider_id DESC NULLS LAST
    ) = 1
)
SELECT
    trip_id, rider_id, started_at, local_inicio, local_fim, distance,
    min(trip_id) OVER same_trip AS first_trip_id,
    count(*) OVER same_trip AS entries
FROM latest
WHERE routed AND rider_id IS NOT NULL AND started_at IS NOT NULL
WINDOW same_trip AS (PARTITION BY rider_id, started_at, local_inicio, local_fim)
QUALIFY trip_id > first_trip_id
