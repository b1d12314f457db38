WITH deciding AS (
    SELECT *
    FROM trip_edits
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT
    trip_id, data_inicio, categoria, local_inicio, local_fim, proposito, distancia,
    edit_id AS last_edit_id
FROM deciding
WHERE edit_kind <> 'delete'
UNION ALL
SELECT trip_id, data_inicio, categoria, local_inicio, local_fim, proposito, distancia, NULL
FROM ($latest_trip_versions)
WHERE trip_id NOT IN (SELECT trip_id FROM trip_edits)
