WITH searches AS (
    SELECT session_id, ts, min(keyword) AS keyword
    FROM session_rows
    WHERE keyword IS NOT NULL
    GROUP BY ALL
)
SELECT
    keyword,
    count(*) FILTER (kind = 'search') AS search_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count
FROM (
    SELECT keyword, 'search' AS kind FROM session_rows WHERE keyword IS NOT NULL
    UNION ALL
    SELECT searches.keyword, later.kind
    FROM session_rows AS later
    ASOF JOIN searches ON later.session_id = searches.session_id AND later.ts > searches.ts
    WHERE later.kind IN ('click', 'order')
)
GROUP BY keyword
