SELECT
    if(ts IS NULL, 'unknown', action_time[1:10]) AS day_label,
    sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_out,
    count(*) FILTER (
        action_date IS DISTINCT FROM if(ts IS NULL, 'unknown', action_time[1:10])
    ) AS refiled_rows
FROM (SELECT *, count(*) AS copies FROM actions GROUP BY ALL)
GROUP BY day_label
