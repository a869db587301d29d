WITH events AS (
    SELECT
        *,
        lead(searched) OVER (PARTITION BY session_id ORDER BY ts, searched NULLS LAST)
            AS next_keyword
    FROM (
        SELECT session_id, ts, keyword AS searched FROM session_rows WHERE keyword IS NOT NULL
        UNION ALL
        SELECT session_id, ts, NULL FROM session_rows WHERE kind = 'click'
    )
)
SELECT
    searched AS keyword,
    next_keyword,
    count(DISTINCT session_id) AS session_count,
    row_number() OVER (PARTITION BY searched ORDER BY session_count DESC, next_keyword)::INT AS rank
FROM events
WHERE searched <> next_keyword
GROUP BY searched, next_keyword
QUALIFY rank <= 3
