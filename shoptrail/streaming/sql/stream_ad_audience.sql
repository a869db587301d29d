SELECT
    ad_id,
    coalesce(gender, 'unknown') AS gender,
    coalesce(age_band, -1) AS age_band,
    count(*) AS click_count
FROM clicks LEFT JOIN segments ON clicks.user_id = segments.user_id::VARCHAR
GROUP BY ALL
