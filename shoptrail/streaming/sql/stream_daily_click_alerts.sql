SELECT
    click_date, user_id, ad_id,
    count(*) AS click_count,
    list(arrived_ms ORDER BY arrived_ms)[100] AS alerted_at_ms
FROM clicks
GROUP BY click_date, user_id, ad_id
HAVING count(*) >= 100
