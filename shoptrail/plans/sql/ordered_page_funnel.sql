WITH RECURSIVE reached AS (
    SELECT session_id, 1 AS step, min(place) AS place
    FROM session_rows
    WHERE page_id = 1
    GROUP BY session_id
    UNION ALL
    SELECT session_id, step + 1, min(later.place)
    FROM reached JOIN session_rows AS later USING (session_id)
    WHERE step < 7 AND later.page_id = step + 1 AND later.place > reached.place
    GROUP BY session_id, step
)
SELECT
    step::INT AS step,
    count(session_id) AS session_count,
    session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS share_of_previous
FROM range(1, 8) AS steps (step) LEFT JOIN reached USING (step)
GROUP BY steps.step
