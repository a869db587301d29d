WITH hours AS (
    SELECT ad_id, click_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS click_count
    FROM clicks
    GROUP BY ALL
)
SELECT later.*, coalesce(sum(earlier.click_count), 0) / 24 AS baseline
FROM hours AS later
LEFT JOIN hours AS earlier
    ON earlier.ad_id = later.ad_id
    AND later.hour_start_ms - earlier.hour_start_ms BETWEEN 1 AND 86400000
GROUP BY later.ad_id, later.hour_start_ms, later.click_count
HAVING later.click_count >= greatest(10, 4 * baseline)
