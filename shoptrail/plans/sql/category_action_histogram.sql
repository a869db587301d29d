SELECT
    action_day,
    count(*) AS key_count,
    sum(n)::BIGINT AS total_count,
    '{' || string_agg(concat('"', name, '":', n), ',' ORDER BY name) || '}' AS histogram_json
FROM (
    SELECT ts::DATE AS action_day, concat(category_id, '_', kind) AS name, count(*) AS n
    FROM category_events
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY action_day
