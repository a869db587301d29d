WITH leaders AS (
    SELECT
        click_date, area, ad_id,
        count(*) AS click_count,
        row_number() OVER (PARTITION BY click_date, area ORDER BY count(*) DESC, ad_id)::INT AS rank
    FROM clicks
    GROUP BY click_date, area, ad_id
    QUALIFY rank <= 3
)
SELECT leaders.*, '{' || entries || '}' AS area_json
FROM leaders
JOIN (
    SELECT
        click_date, area,
        string_agg(concat(to_json(ad_id), ':', click_count), ',' ORDER BY rank) AS entries
    FROM leaders
    GROUP BY ALL
) USING (click_date, area)
