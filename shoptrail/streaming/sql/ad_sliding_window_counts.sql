SELECT ad_id, (click_ms // 10000 - back) * 10000 AS window_start_ms, count(*) AS click_count
FROM (SELECT ad_id, click_ms, unnest(range(6)) AS back FROM clicks)
GROUP BY ALL
