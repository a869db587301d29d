SELECT message_id, 'ok' AS status, click_ms, click_date, area, city, user_id, ad_id FROM clicks
UNION ALL BY NAME
SELECT message_id, status FROM messages WHERE status <> 'ok'
