SELECT
    dt_refe,
    count(*) AS trips,
    count(*) FILTER (minutes > 0) AS timed_trips,
    count(*) FILTER (minutes > 0 AND CAST(ended_at AS DATE) > dt_refe) AS overnight_trips,
    CAST(sum(minutes) FILTER (minutes > 0) AS BIGINT) AS total_minutes,
    max(minutes) FILTER (minutes > 0) AS max_minutes,
    CAST(sum(distance) FILTER (minutes > 0 AND distance > 0) AS DOUBLE)
        / (sum(minutes) FILTER (minutes > 0 AND distance > 0) / 60) AS avg_speed
FROM (SELECT *, date_diff('minute', started_at, ended_at) AS minutes FROM ($cleaned_trips))
WHERE dt_refe IS NOT NULL
GROUP BY dt_refe
