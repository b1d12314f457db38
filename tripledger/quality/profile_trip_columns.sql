WITH cells AS (
    SELECT column_name, value
    FROM trips_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN
            (data_inicio, categoria, local_inicio, local_fim, proposito, distancia)
    )
),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_rows
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_rows DESC, value) = 1
)
SELECT
    names.column_name,
    count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
    count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_rows), 0) AS top_rows
FROM unnest(['data_inicio', 'categoria', 'local_inicio', 'local_fim', 'proposito', 'distancia'])
    AS names (column_name)
LEFT JOIN cells ON cells.column_name = names.column_name
LEFT JOIN commonest ON commonest.column_name = names.column_name
GROUP BY names.column_name
