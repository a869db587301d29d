WITH RECURSIVE slots AS (
    SELECT DISTINCT user_id, ad_id, area, city, click_ms // 1000 AS moment FROM clicks
),
links AS (
    SELECT a.user_id, b.user_id AS other
    FROM slots AS a JOIN slots AS b USING (ad_id, area, city, moment)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT connected.user_id, links.other
    FROM connected JOIN links ON connected.other = links.user_id
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM connected GROUP BY user_id
