WITH trips AS ($cleaned_trips),
spellings AS (
    SELECT 'categoria' AS column_name, category AS spelling, dt_refe FROM trips
    UNION ALL
    SELECT 'proposito', purpose, dt_refe FROM trips
),
labels (column_name, meant_label, folded) AS (
    VALUES
        ('categoria', 'Negocio', 'negocio'),
        ('categoria', 'Pessoal', 'pessoal'),
        ('proposito', 'Reunião', 'reuniao')
)
SELECT column_name, spelling, meant_label, count(*) AS trips, count(DISTINCT dt_refe) AS days_affected
FROM spellings JOIN labels USING (column_name)
WHERE spelling <> meant_label
    AND regexp_replace(lower(strip_accents(spelling)), '[^a-z0-9]', '', 'g') = folded
GROUP BY ALL
