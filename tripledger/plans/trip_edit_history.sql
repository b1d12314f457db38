SELECT
    edit_id,
    trip_id,
    CAST(row_number() OVER trip AS INTEGER) AS version_no,
    edited_at AS valid_from,
    lead(edited_at) OVER trip AS valid_to,
    edit_kind = 'delete' AS is_deleted,
    data_inicio, categoria, local_inicio, local_fim, proposito, distancia,
    CASE WHEN row_number() OVER trip > 1 THEN concat_ws(
        ',',
        CASE WHEN data_inicio IS DISTINCT FROM lag(data_inicio) OVER trip THEN 'data_inicio' END,
        CASE WHEN categoria IS DISTINCT FROM lag(categoria) OVER trip THEN 'categoria' END,
        CASE WHEN local_inicio IS DISTINCT FROM lag(local_inicio) OVER trip THEN 'local_inicio' END,
        CASE WHEN local_fim IS DISTINCT FROM lag(local_fim) OVER trip THEN 'local_fim' END,
        CASE WHEN proposito IS DISTINCT FROM lag(proposito) OVER trip THEN 'proposito' END,
        CASE WHEN distancia IS DISTINCT FROM lag(distancia) OVER trip THEN 'distancia' END
    ) END AS changed_columns
FROM (SELECT DISTINCT * FROM trip_edits)
WINDOW trip AS (PARTITION BY trip_id ORDER BY edited_at, edit_id)
