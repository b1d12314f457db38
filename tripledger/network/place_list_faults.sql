WITH RECURSIVE above (place_id, ancestor_id) AS (
    SELECT place_id, parent_id FROM places
    UNION
    SELECT above.place_id, parent_id FROM above JOIN places ON places.place_id = ancestor_id
)
SELECT
    place_id,
    place_name,
    concat_ws(
        ',',
        CASE WHEN place_id > (SELECT min(place_id) FROM places WHERE place_name = listed.place_name)
            THEN 'name_taken' END,
        CASE WHEN place_kind IS NULL THEN 'kind_missing' END,
        CASE WHEN parent_id NOT IN (SELECT place_id FROM places) THEN 'parent_unlisted' END,
        CASE WHEN place_id IN (SELECT place_id FROM above WHERE ancestor_id = above.place_id)
            THEN 'inside_itself' END
    ) AS faults,
    (SELECT count(*) FROM trips_raw WHERE local_inicio = place_name)
        + (SELECT count(*) FROM trips_raw WHERE local_fim = place_name) AS name_uses
FROM places AS listed
WHERE faults <> ''
