SELECT
    CASE grouping(area, city, ad_id)
        WHEN 0 THEN 'ad' WHEN 1 THEN 'city' WHEN 3 THEN 'area' ELSE 'day'
    END AS level,
    click_date, area, city, ad_id,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count
FROM clicks
GROUP BY click_date, ROLLUP (area, city, ad_id)
