SELECT click_product_id AS product_id, count(*) AS click_estimate
FROM user_visit_action
WHERE click_product_id <> -1
GROUP BY product_id
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
