WITH crawlers AS (
    SELECT DISTINCT session_id, true AS crawler
    FROM session_rows
    GROUP BY session_id, date_trunc('minute', ts)
    HAVING count(*) >= 30
)
SELECT
    click_category_id AS category_id,
    count(*) - count(crawler) AS clean_clicks,
    row_number() OVER (ORDER BY clean_clicks DESC, category_id)::INT AS clean_rank,
    count(*) AS all_clicks,
    row_number() OVER (ORDER BY all_clicks DESC, category_id)::INT AS all_rank
FROM actions LEFT JOIN crawlers USING (session_id)
WHERE kind = 'click'
GROUP BY category_id
QUALIFY clean_rank <= 10
