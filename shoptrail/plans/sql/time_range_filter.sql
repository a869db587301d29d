SELECT ts AS action_ts, user_id, session_id, page_id, kind AS action_type
FROM actions
WHERE ts >= '2024-03-05' AND ts < '2024-03-31'
