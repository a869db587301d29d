SELECT concat_ws(' ', click_ms, area, city, user_id, ad_id) AS log_line FROM clicks
