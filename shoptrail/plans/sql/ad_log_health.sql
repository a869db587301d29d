SELECT
    arrived_ms // 3600000 * 3600000 AS hour_start_ms,
    count(*) AS row_count,
    count(*) - count(DISTINCT message_id) AS redelivered_rows,
    count(*) FILTER (status <> 'ok') AS malformed_rows,
    count(*) FILTER (lag > 60000) AS late_clicks,
    count(*) FILTER (lag < 0) AS future_clicks,
    max(lag) AS max_lag_ms
FROM (
    SELECT *, CASE WHEN status = 'ok' THEN arrived_ms - fields[1]::BIGINT END AS lag FROM messages
)
GROUP BY hour_start_ms
