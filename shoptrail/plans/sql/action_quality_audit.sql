SELECT rule, bad_rows, total_rows
FROM (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (ts IS NULL) AS bad_time,
        count(ts) FILTER (action_date IS DISTINCT FROM action_time[1:10]) AS other_day,
        count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (
            click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)
        ) AS unknown_product,
        count(*) FILTER (list_count([
            nullif(click_category_id, -1)::VARCHAR,
            order_category_ids, pay_category_ids, search_keyword
        ]) > 1) AS several_kinds,
        count(*) FILTER (
            len(split(order_category_ids, ',')) > len(order_categories)
            OR len(split(order_product_ids, ',')) > len(order_products)
            OR len(split(pay_category_ids, ',')) > len(pay_categories)
            OR len(split(pay_product_ids, ',')) > len(pay_products)
        ) AS bad_list
    FROM actions
)
UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE total_rows)))
