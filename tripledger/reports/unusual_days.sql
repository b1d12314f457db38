WITH days AS (SELECT dt_refe, count(*) AS n FROM ($cleaned_trips) GROUP BY dt_refe),
dates AS (
    SELECT CAST(unnest(generate_series(min(dt_refe), max(dt_refe), INTERVAL 1 DAY)) AS DATE) AS dt_refe
    FROM days
),
compared AS (
    SELECT
        dt_refe,
        coalesce(n, 0) AS trips,
        CAST(list_median([
            coalesce(lag(n, 7) OVER calendar, 0), coalesce(lag(n, 14) OVER calendar, 0),
            coalesce(lag(n, 21) OVER calendar, 0), coalesce(lag(n, 28) OVER calendar, 0)
        ]) AS DECIMAL(20, 1)) AS baseline
    FROM dates LEFT JOIN days USING (dt_refe)
    WINDOW calendar AS (ORDER BY dt_refe)
)
SELECT *, CASE WHEN trips = 0 THEN 'missing' WHEN trips > baseline THEN 'high' ELSE 'low' END AS finding
FROM compared
WHERE baseline >= 5 AND (trips > 2 * baseline OR 2 * trips < baseline)
