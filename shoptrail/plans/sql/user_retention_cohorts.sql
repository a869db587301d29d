SELECT
    cohort_day,
    (day - cohort_day)::INT AS day_offset,
    count(*) AS active_users,
    first(count(*)) OVER (PARTITION BY cohort_day ORDER BY day) AS cohort_size,
    active_users / cohort_size AS retention
FROM (
    SELECT DISTINCT
        user_id,
        ts::DATE AS day,
        min(ts::DATE) OVER (PARTITION BY user_id) AS cohort_day
    FROM actions
    WHERE ts IS NOT NULL
)
GROUP BY cohort_day, day
