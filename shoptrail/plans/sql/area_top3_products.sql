SELECT
    area,
    product_id,
    product_name,
    sum(n)::BIGINT AS click_count,
    row_number() OVER (PARTITION BY area ORDER BY sum(n) DESC, product_id)::INT AS rank,
    first(city_id ORDER BY n DESC, city_id) AS top_city_id,
    max(n) / sum(n) AS top_city_share
FROM (
    SELECT coalesce(area, 'unknown') AS area, city_id, click_product_id AS product_id, count(*) AS n
    FROM user_visit_action LEFT JOIN city_info USING (city_id)
    WHERE click_product_id <> -1
    GROUP BY ALL
)
LEFT JOIN product_info USING (product_id)
GROUP BY area, product_id, product_name
QUALIFY rank <= 3
