WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_products) AS ids
    FROM actions
    WHERE kind = 'order' AND len(order_products) > 0
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT basket, unnest(ids) AS id FROM baskets)
)
SELECT
    a.id AS product_a,
    b.id AS product_b,
    count(*) AS pair_count,
    a.n AS count_a,
    b.n AS count_b,
    count(*) / a.n AS confidence,
    count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.id < b.id
GROUP BY a.id, b.id, a.n, b.n
HAVING count(*) >= 3
