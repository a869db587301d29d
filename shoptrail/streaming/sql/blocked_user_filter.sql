SELECT message_id, click_ms, area, city, user_id, ad_id
FROM clicks ANTI JOIN blocked_users USING (user_id)
