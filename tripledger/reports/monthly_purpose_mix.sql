WITH mix AS (
    SELECT
        month_start,
        purpose AS proposito,
        count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS purpose_share
    FROM ($cleaned_trips)
    WHERE dt_refe IS NOT NULL AND purpose IS NOT NULL
    GROUP BY month_start, purpose
)
SELECT
    mix.*,
    CASE
        WHEN mix.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM mix)
        THEN coalesce(earlier.purpose_share, 0)
    END AS previous_share,
    mix.trips - coalesce(earlier.trips, 0) AS trip_change
FROM mix
LEFT JOIN mix AS earlier
    ON earlier.proposito = mix.proposito AND earlier.month_start = mix.month_start - INTERVAL 1 MONTH
