SELECT
    condition_id,
    from_page,
    to_page,
    count(*) AS transition_count,
    visit_count,
    floor(count(*)::DOUBLE / visit_count * 100)::BIGINT AS conversion_pct
FROM (
    SELECT
        condition_id,
        session_id,
        page_id AS from_page,
        lead(page_id) OVER (PARTITION BY condition_id, session_id ORDER BY ts, page_id) AS to_page,
        count(*) OVER (PARTITION BY condition_id, page_id) AS visit_count
    FROM conditions
    JOIN actions ON ts >= coalesce(start_at, '-infinity') AND ts < coalesce(end_before, 'infinity')
    WHERE status = 'ok'
)
JOIN conditions USING (condition_id)
WHERE session_id <> '' AND list_contains(moves, concat(from_page, '-', to_page))
GROUP BY condition_id, from_page, to_page, visit_count
