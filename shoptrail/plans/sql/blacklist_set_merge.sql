SELECT
    user_id,
    count(listed) > 0 AS was_listed,
    coalesce(max(total), 0) AS top_count,
    count(*) FILTER (total >= 100) AS ads_over_limit
FROM user_ad_totals FULL JOIN (SELECT user_id, true AS listed FROM blocked_users) USING (user_id)
GROUP BY user_id
HAVING was_listed OR ads_over_limit > 0
