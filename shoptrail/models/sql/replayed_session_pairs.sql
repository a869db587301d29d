WITH sets AS (
    SELECT session_id, click_product_id, count(*) OVER (PARTITION BY session_id) AS size
    FROM user_visit_action
    WHERE session_id <> '' AND click_product_id <> -1
    GROUP BY session_id, click_product_id
    QUALIFY size >= 8
)
SELECT
    a.session_id AS session_a,
    b.session_id AS session_b,
    count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b USING (click_product_id)
WHERE a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.size, b.size
HAVING similarity >= 0.8
