WITH sessions AS (
    SELECT date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS n
    FROM session_rows
    GROUP BY session_id
)
SELECT
    measure,
    band_start,
    count(*) AS session_count,
    count(*) / (SELECT count(*) FROM sessions) AS share
FROM (
    SELECT
        list_max([b FOR b IN [0, 10, 30, 60, 180, 600, 1800] IF b <= seconds]) AS duration,
        list_max([b FOR b IN [1, 2, 4, 7, 10, 30, 60] IF b <= n]) AS steps
    FROM sessions
)
UNPIVOT (band_start FOR measure IN (duration, steps))
GROUP BY measure, band_start
