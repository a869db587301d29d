SELECT
    click_date,
    area,
    '{' || array_to_string(
        list(concat(to_json(ad_id), ':', n) ORDER BY n DESC, ad_id)[1:3], ','
    ) || '}' AS area_json
FROM (SELECT click_date, area, ad_id, count(*) AS n FROM clicks GROUP BY ALL)
GROUP BY click_date, area
