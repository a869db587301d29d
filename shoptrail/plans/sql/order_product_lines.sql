SELECT lines.*, extend_info
FROM (
    SELECT
        user_id,
        session_id,
        action_time,
        kind AS action_type,
        generate_subscripts(ids, 1)::INT AS line_number,
        unnest(ids) AS product_id
    FROM (SELECT *, if(kind = 'order', order_products, pay_products) AS ids FROM actions)
    WHERE kind IN ('order', 'pay')
) AS lines
LEFT JOIN product_info USING (product_id)
