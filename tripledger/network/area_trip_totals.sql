WITH RECURSIVE inside (place_id, area_id) AS (
    SELECT place_id, place_id FROM places
    UNION
    SELECT inside.place_id, parent.place_id
    FROM inside
    JOIN places AS area ON area.place_id = inside.area_id
    JOIN places AS parent ON parent.place_id = area.parent_id
),
trips AS (
    SELECT (SELECT min(place_id) FROM places WHERE place_name = local_inicio) AS place_id, distance
    FROM ($cleaned_trips)
)
SELECT
    places.place_id,
    place_name,
    CAST((SELECT count(*) - 1 FROM inside WHERE inside.place_id = places.place_id) AS INTEGER)
        AS ancestors,
    count(*) FILTER (trips.place_id = places.place_id) AS own_trips,
    count(trips.place_id) AS area_trips,
    CAST(coalesce(sum(distance), 0) AS DECIMAL(20, 1)) AS area_distance
FROM places
JOIN inside ON inside.area_id = places.place_id
LEFT JOIN trips ON trips.place_id = inside.place_id
GROUP BY places.place_id, place_name
