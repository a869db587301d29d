WITH before_order AS (
    SELECT * FROM session_rows
    QUALIFY ts < min(ts) FILTER (kind = 'order') OVER (PARTITION BY session_id)
),
last_four AS (
    SELECT * FROM before_order
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY place DESC) <= 4
)
SELECT
    path,
    count(*) AS session_count,
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank
FROM (SELECT string_agg(page_id, '>' ORDER BY place) AS path FROM last_four GROUP BY session_id)
GROUP BY path
QUALIFY rank <= 20
