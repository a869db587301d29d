SELECT
    ts::DATE AS action_day,
    ts AS action_ts,
    user_id,
    session_id,
    page_id,
    kind AS action_type,
    search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    order_categories AS order_category_ids,
    order_products AS order_product_ids,
    pay_categories AS pay_category_ids,
    pay_products AS pay_product_ids,
    city_id
FROM actions
WHERE ts IS NOT NULL
