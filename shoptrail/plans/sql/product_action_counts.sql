SELECT
    product_id, extend_info,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id
    ) AS rank
FROM product_info
LEFT JOIN (
    SELECT
        kind,
        unnest(CASE kind
            WHEN 'click' THEN [nullif(click_product_id, -1)]
            WHEN 'order' THEN order_products
            WHEN 'pay' THEN pay_products
        END) AS product_id
    FROM actions
) USING (product_id)
GROUP BY product_id, extend_info
