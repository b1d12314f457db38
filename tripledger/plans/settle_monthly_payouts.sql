-- Every close is worked out from scratch, from all that was known at it.
WITH closes AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month_start FROM trips_raw
    UNION
    SELECT CAST(date_trunc('month', edited_at) AS DATE) FROM trip_edits
),
loaded AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY trip_id) >= month_start AS is_new
    FROM closes JOIN trips_raw ON loaded_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, trip_id
        ORDER BY
            loaded_at DESC, upload_id DESC, data_inicio DESC NULLS LAST, categoria DESC NULLS LAST,
            local_inicio DESC NULLS LAST, local_fim DESC NULLS LAST, proposito DESC NULLS LAST,
            distancia DESC NULLS LAST, rider_id DESC NULLS LAST
    ) = 1
),
edited AS (
    SELECT *
    FROM closes JOIN trip_edits ON edited_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, trip_id ORDER BY edited_at DESC, edit_id DESC
    ) = 1
),
standing AS (
    SELECT
        month_start, trip_id, rider_id, is_new,
        if(edit_id IS NULL, loaded.data_inicio, edited.data_inicio) AS data_inicio,
        if(edit_id IS NULL, loaded.categoria, edited.categoria) AS categoria,
        if(edit_id IS NULL, loaded.proposito, edited.proposito) AS proposito,
        if(edit_id IS NULL, loaded.distancia, edited.distancia) AS distancia
    FROM loaded LEFT JOIN edited USING (month_start, trip_id)
    WHERE edit_kind IS DISTINCT FROM 'delete'
),
priced AS (
    SELECT month_start, rider_id, is_new, round(distance * rate, 2) AS amount
    FROM (SELECT month_start, trip_id, rider_id, is_new, $cleaned_values FROM standing)
    JOIN mileage_rates ON mileage_rates.categoria = category AND valid_from <= dt_refe
    WHERE distance > 0
    QUALIFY row_number() OVER (
        PARTITION BY month_start, trip_id ORDER BY valid_from DESC, rate_id DESC
    ) = 1
),
owed AS (
    SELECT
        rider_id, month_start,
        sum(if(is_new, amount, 0)) AS new_amount,
        sum(amount) AS owed_to_date,
        sum(amount) - lag(sum(amount), 1, 0) OVER (PARTITION BY rider_id ORDER BY month_start)
            AS payout
    FROM (
        FROM priced
        UNION ALL
        SELECT month_start, rider_id, false, 0 FROM closes, (SELECT DISTINCT rider_id FROM priced)
    )
    GROUP BY rider_id, month_start
)
SELECT
    rider_id,
    month_start,
    CAST(new_amount AS DECIMAL(24, 2)) AS new_amount,
    CAST(payout - new_amount AS DECIMAL(24, 2)) AS correction,
    CAST(payout AS DECIMAL(24, 2)) AS payout,
    CAST(owed_to_date AS DECIMAL(24, 2)) AS owed_to_date
FROM owed
WHERE new_amount <> 0 OR payout <> 0
