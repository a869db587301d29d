SELECT ad_id, click_ms // 10000 * 10000 AS bucket_start_ms, count(*) AS click_count
FROM (SELECT *, (max(arrived_ms) OVER () // 10000 + 1) * 10000 AS as_of FROM clicks)
WHERE click_ms >= as_of - 60000 AND click_ms < as_of
GROUP BY ALL
