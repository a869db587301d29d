WITH RECURSIVE moves AS (
    SELECT
        product_id AS source,
        lead(product_id) OVER (PARTITION BY session_id ORDER BY place) AS target
    FROM product_rows
    QUALIFY source <> target
),
voters AS (
    SELECT source, target FROM moves
    UNION ALL
    SELECT target, source FROM moves
    UNION ALL
    SELECT DISTINCT product_id, product_id FROM product_rows
),
labelled AS (
    SELECT DISTINCT 0 AS iteration, product_id, product_id AS label FROM product_rows
    UNION ALL
    SELECT iteration + 1, target, label
    FROM labelled JOIN voters ON product_id = source
    WHERE iteration < 10
    GROUP BY iteration, target, label
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, label) = 1
)
SELECT product_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled
WHERE iteration = 10
