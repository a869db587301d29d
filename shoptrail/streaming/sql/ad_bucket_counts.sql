SELECT ad_id, click_ms // 10000 * 10000 AS bucket_start_ms, count(*) AS click_count
FROM clicks
GROUP BY ALL
