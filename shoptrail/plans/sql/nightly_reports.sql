SELECT
    'category_top10' AS report,
    category_id::VARCHAR AS item,
    click_count AS amount,
    rank::BIGINT AS figure
FROM top_categories
UNION ALL
SELECT 'category_session_top10', concat(category_id, ':', session_id), click_count, rank
FROM top_sessions
UNION ALL
SELECT 'page_conversion', concat(from_page, '-', to_page), transition_count, conversion_pct
FROM flow_conversion
