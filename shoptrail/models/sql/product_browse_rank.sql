WITH RECURSIVE moves AS (
    SELECT
        product_id AS source,
        lead(product_id) OVER (PARTITION BY session_id ORDER BY place) AS target
    FROM product_rows
    QUALIFY source <> target
),
edges AS (
    SELECT source, target, 1 / count(*) OVER (PARTITION BY source) AS share, false AS dead_end
    FROM moves
    UNION ALL
    SELECT DISTINCT product_id, product_id, 0, product_id NOT IN (SELECT source FROM moves)
    FROM product_rows
),
scores AS (
    SELECT 0 AS iteration, product_id, 1 / count(*) OVER () AS score
    FROM product_rows
    GROUP BY product_id
    UNION ALL
    SELECT
        iteration + 1,
        target,
        0.85 * sum(score * share)
            + (0.15 + 0.85 * sum(sum(if(dead_end, score, 0))) OVER ()) / count(*) OVER ()
    FROM scores JOIN edges ON product_id = source
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT product_id, score FROM scores WHERE iteration = 20
