WITH gaps AS (
    SELECT *, click_ms - lag(click_ms) OVER (PARTITION BY user_id ORDER BY click_ms) AS gap
    FROM clicks
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY user_id ORDER BY click_ms) AS burst
    FROM gaps
)
SELECT
    user_id,
    min(click_ms) AS first_ms,
    max(click_ms) AS last_ms,
    count(*) AS click_count,
    count(DISTINCT ad_id) AS ad_count
FROM bursts
GROUP BY user_id, burst
