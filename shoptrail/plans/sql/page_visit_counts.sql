SELECT page_id, count(*) AS visit_count FROM actions GROUP BY ALL
