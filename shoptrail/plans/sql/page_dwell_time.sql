SELECT
    page_id,
    count(*) AS dwell_count,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT page_id, date_diff('second', ts, next_ts) AS seconds FROM session_rows)
WHERE seconds <= 1800
GROUP BY page_id
