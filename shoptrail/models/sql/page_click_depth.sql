WITH RECURSIVE links AS (
    SELECT page_id AS source, next_page AS target
    FROM session_rows
    WHERE next_page IS NOT NULL
    GROUP BY source, target
    QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY source)
),
walks AS (
    SELECT 1::BIGINT AS page_id, 0 AS depth, NULL::BIGINT AS via_page
    UNION
    SELECT target, depth + 1, source
    FROM walks JOIN links ON page_id = source
    WHERE depth < (SELECT count(DISTINCT source) FROM links)
)
SELECT page_id, min(depth) AS depth, first(via_page ORDER BY depth, via_page) AS via_page
FROM (SELECT DISTINCT page_id FROM session_rows) LEFT JOIN walks USING (page_id)
GROUP BY page_id
