SELECT
    hour_start_ms,
    ad_id,
    count(*) FILTER (arrived_ms < hour_start_ms + 4200000) AS on_time_clicks,
    count(*) FILTER (arrived_ms >= hour_start_ms + 4200000) AS late_clicks
FROM (SELECT *, click_ms // 3600000 * 3600000 AS hour_start_ms FROM clicks)
GROUP BY ALL
