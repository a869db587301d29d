SELECT
    a.product_id,
    b.product_id AS neighbor_id,
    count(DISTINCT session_id) AS shared_sessions,
    shared_sessions / a.sessions AS share,
    row_number() OVER (
        PARTITION BY a.product_id ORDER BY shared_sessions DESC, neighbor_id
    )::INT AS rank
FROM (
    SELECT *, count(DISTINCT session_id) OVER (PARTITION BY product_id) AS sessions
    FROM product_rows
) AS a
JOIN product_rows AS b USING (session_id)
WHERE abs(a.place - b.place) <= 3 AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sessions
QUALIFY rank <= 5
