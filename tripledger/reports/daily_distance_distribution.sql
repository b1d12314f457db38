SELECT
    dt_refe,
    count(km) AS measured_trips,
    quantile_cont(km, 0.25) AS p25,
    quantile_cont(km, 0.50) AS p50,
    quantile_cont(km, 0.75) AS p75,
    quantile_cont(km, 0.95) AS p95,
    stddev_samp(km) AS distance_sd
FROM (SELECT dt_refe, CAST(distance AS DOUBLE) AS km FROM ($cleaned_trips))
GROUP BY dt_refe
