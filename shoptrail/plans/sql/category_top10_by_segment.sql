SELECT
    gender, age_band, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        PARTITION BY gender, age_band
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank
FROM (
    SELECT
        coalesce(gender, 'unknown') AS gender,
        coalesce(age_band, -1) AS age_band,
        category_id,
        kind
    FROM category_events LEFT JOIN segments USING (user_id)
)
GROUP BY gender, age_band, category_id
QUALIFY rank <= 10
