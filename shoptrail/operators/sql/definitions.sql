-- The relations that the other statements build on.
WITH actions AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND action_time >= '0001'
            THEN try_cast(action_time AS TIMESTAMP)
        END AS ts,
        CASE
            WHEN click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay'
            WHEN search_keyword IS NOT NULL THEN 'search'
            ELSE 'view'
        END AS kind,
        nullif(lower(regexp_replace(trim(search_keyword, ' '), ' +', ' ', 'g')), '') AS keyword,
        [t::BIGINT FOR t IN split(order_category_ids, ',') IF t ~ '^ *\d{1,18} *$']
            AS order_categories,
        [t::BIGINT FOR t IN split(order_product_ids, ',') IF t ~ '^ *\d{1,18} *$']
            AS order_products,
        [t::BIGINT FOR t IN split(pay_category_ids, ',') IF t ~ '^ *\d{1,18} *$']
            AS pay_categories,
        [t::BIGINT FOR t IN split(pay_product_ids, ',') IF t ~ '^ *\d{1,18} *$']
            AS pay_products
    FROM user_visit_action
),
category_events AS (
    SELECT
        user_id, session_id, ts, kind,
        unnest(CASE kind
            WHEN 'click' THEN [click_category_id]
            WHEN 'order' THEN order_categories
            WHEN 'pay' THEN pay_categories
        END) AS category_id
    FROM actions
),
session_rows AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        lead(page_id) OVER in_order AS next_page,
        lead(ts) OVER in_order AS next_ts
    FROM actions
    WHERE session_id <> '' AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, page_id)
),
product_rows AS (
    SELECT
        session_id,
        click_product_id AS product_id,
        row_number() OVER (PARTITION BY session_id ORDER BY ts, click_product_id) AS place
    FROM actions
    WHERE session_id <> '' AND ts IS NOT NULL AND click_product_id <> -1
),
segments AS (
    SELECT
        user_id,
        coalesce(nullif(lower(gender), ''), 'unknown') AS gender,
        CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 ELSE -1 END AS age_band
    FROM user_info
),
messages AS (
    SELECT
        message_id,
        epoch_us(arrived_at) // 1000 AS arrived_ms,
        split(log_line, ' ') AS fields,
        CASE
            WHEN coalesce(log_line, '') = '' THEN 'no_line'
            WHEN len(fields) < 5 THEN 'too_short'
            WHEN list_contains(fields[1:5], '') THEN 'empty_field'
            WHEN NOT fields[1] ~ '^\d{1,13}$' THEN 'bad_time'
            ELSE 'ok'
        END AS status
    FROM ads_log
),
clicks AS (
    SELECT
        message_id,
        arrived_ms,
        CASE WHEN status = 'ok' THEN fields[1]::BIGINT END AS click_ms,
        epoch_ms(click_ms)::DATE AS click_date,
        fields[2] AS area,
        fields[3] AS city,
        fields[4] AS user_id,
        fields[5] AS ad_id
    FROM messages
    WHERE status = 'ok'
),
admitted_clicks AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY arrived_ms) AS nth
        FROM clicks ANTI JOIN blocked_users USING (user_id)
    )
    QUALIFY coalesce(
        arrived_ms // 5000
            <= min(arrived_ms // 5000) FILTER (nth = 100) OVER (PARTITION BY user_id),
        true
    )
),
counters AS (
    SELECT
        *,
        split(hash_field, ':') AS pieces,
        CASE WHEN hash_value ~ '^\d{1,15}$' THEN hash_value::BIGINT END AS stored
    FROM counter_store
),
user_ad_totals AS (
    SELECT user_id, ad_id, stored, added, coalesce(stored, 0) + coalesce(added, 0) AS total
    FROM (
        SELECT pieces[1] AS user_id, pieces[2] AS ad_id, stored
        FROM counters
        WHERE hash_name = 'user:adver:clickcount'
            AND len(pieces) = 2 AND NOT list_contains(pieces, '') AND stored IS NOT NULL
    )
    FULL JOIN (SELECT user_id, ad_id, count(*) AS added FROM clicks GROUP BY ALL)
        USING (user_id, ad_id)
),
condition_texts AS (
    SELECT
        condition_id,
        CASE WHEN json_valid(params_json) THEN params_json::JSON END AS params,
        nullif(regexp_replace(params ->> '$.startDate', '^[\x00-\x20]+$', ''), '') AS start_text,
        nullif(regexp_replace(params ->> '$.endDate', '^[\x00-\x20]+$', ''), '') AS end_text,
        [
            b IS NULL OR (
                b ~ '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
                AND b >= '0001' AND try_cast(b AS TIMESTAMP) IS NOT NULL
            )
            FOR b IN [start_text, end_text]
        ] AS usable,
        if(json_type(params, '$.targetPageFlow') = 'VARCHAR', params ->> '$.targetPageFlow', '')
            AS flow,
        [t::BIGINT FOR t IN split(flow, ',') IF t ~ '^ *\d{1,18} *$'] AS pages
    FROM job_conditions
),
conditions AS (
    SELECT
        condition_id,
        CASE
            WHEN json_type(params) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_contains(usable, false) THEN 'bad_date'
            ELSE 'ok'
        END AS status,
        try_cast(start_text AS TIMESTAMP) AS start_at,
        try_cast(end_text AS TIMESTAMP) + to_seconds(if(length(end_text) > 10, 1, 0)) AS end_before,
        [concat(pages[i], '-', pages[i + 1]) FOR i IN range(1, len(pages))] AS moves
    FROM condition_texts
),
top_categories AS (
    SELECT
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count,
        row_number() OVER (
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS rank
    FROM category_events
    WHERE ts >= '2024-03-05' AND ts < '2024-03-31'
    GROUP BY category_id
    QUALIFY rank <= 10
),
top_sessions AS (
    SELECT
        category_id,
        session_id,
        count(*) AS click_count,
        row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS rank
    FROM category_events SEMI JOIN top_categories USING (category_id)
    WHERE ts >= '2024-03-05' AND ts < '2024-03-31' AND kind = 'click' AND session_id <> ''
    GROUP BY category_id, session_id
    QUALIFY rank <= 10
),
flow_conversion AS (
    SELECT
        page_id AS from_page,
        page_id + 1 AS to_page,
        count(*) FILTER (session_id <> '' AND next_page = page_id + 1) AS transition_count,
        count(*) AS visit_count,
        floor(transition_count::DOUBLE / visit_count * 100)::BIGINT AS conversion_pct
    FROM (
        SELECT *, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page
        FROM actions
        WHERE ts >= '2024-03-05' AND ts < '2024-03-31'
    )
    WHERE page_id BETWEEN 1 AND 6
    GROUP BY page_id
    HAVING transition_count > 0
)
