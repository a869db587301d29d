WITH ranks AS (
    SELECT
        ts::DATE AS action_day,
        click_category_id AS category_id,
        count(*) AS click_count,
        row_number() OVER (PARTITION BY action_day ORDER BY count(*) DESC, category_id)::INT AS rank
    FROM actions
    WHERE ts IS NOT NULL AND kind = 'click'
    GROUP BY action_day, category_id
)
SELECT today.*, earlier.rank AS previous_rank, earlier.rank - today.rank AS places_gained
FROM ranks AS today
LEFT JOIN ranks AS earlier
    ON earlier.category_id = today.category_id AND earlier.action_day = today.action_day - 1
