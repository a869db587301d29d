SELECT click_date, ad_id, count(DISTINCT (click_ms, area, city, user_id)) AS billable_clicks
FROM clicks
GROUP BY ALL
