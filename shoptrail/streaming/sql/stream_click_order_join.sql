SELECT message_id, ad_id, actions.user_id, click_ms, epoch_ms(ts) AS order_ms
FROM clicks JOIN actions ON clicks.user_id = actions.user_id::VARCHAR
WHERE kind = 'order' AND order_ms - click_ms BETWEEN 0 AND 1800000
