WITH RECURSIVE climb (place_id, area_id, visited) AS (
    SELECT place_id, place_id, [place_id] FROM places
    UNION ALL
    SELECT climb.place_id, parent.place_id, list_append(visited, parent.place_id)
    FROM climb
    JOIN places AS area ON area.place_id = climb.area_id
    JOIN places AS parent ON parent.place_id = area.parent_id
    WHERE area.place_kind IS DISTINCT FROM 'town' AND NOT list_contains(visited, parent.place_id)
),
towns AS (
    SELECT named.place_name, town.place_id AS town_id, town.place_name AS town
    FROM (SELECT place_name, min(place_id) AS place_id FROM places GROUP BY place_name) AS named
    JOIN climb USING (place_id)
    JOIN places AS town ON town.place_id = climb.area_id AND town.place_kind = 'town'
)
SELECT
    starts.town_id AS origin_id,
    starts.town AS origin,
    ends.town_id AS destination_id,
    ends.town AS destination,
    $summary_metrics
FROM ($cleaned_trips)
LEFT JOIN towns AS starts ON starts.place_name = local_inicio
LEFT JOIN towns AS ends ON ends.place_name = local_fim
GROUP BY origin_id, origin, destination_id, destination
