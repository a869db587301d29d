SELECT DISTINCT user_id FROM clicks GROUP BY user_id, ad_id HAVING count(*) >= 100
