WITH RECURSIVE matches AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS ids, 0::BIGINT AS place FROM session_rows
    UNION ALL
    SELECT session_id, list_append(ids, page_id), min(later.place)
    FROM matches JOIN session_rows AS later USING (session_id)
    WHERE later.place > matches.place AND len(ids) < 7
    GROUP BY session_id, ids, page_id
    QUALIFY count(*) OVER (PARTITION BY ids, page_id) * 10
        >= greatest(100, (SELECT count(DISTINCT session_id) FROM session_rows))
)
SELECT array_to_string(ids, '>') AS pages, len(ids)::INT AS page_count, count(*) AS session_count
FROM matches
WHERE len(ids) > 1
GROUP BY ids
