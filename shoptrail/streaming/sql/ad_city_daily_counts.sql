SELECT
    click_date, area, city, ad_id,
    count(*) AS click_count,
    concat_ws(':', click_date, area, city, ad_id) AS hash_field
FROM clicks
GROUP BY ALL
