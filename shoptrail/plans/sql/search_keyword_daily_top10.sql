SELECT
    ts::DATE AS action_day,
    keyword,
    count(*) AS search_count,
    count(DISTINCT user_id) AS user_count,
    row_number() OVER (PARTITION BY action_day ORDER BY count(*) DESC, keyword)::INT AS rank
FROM actions
WHERE ts IS NOT NULL AND keyword IS NOT NULL
GROUP BY action_day, keyword
QUALIFY rank <= 10
