SELECT
    user_id,
    ad_id,
    coalesce(stored, 0) AS stored_count,
    coalesce(added, 0) AS added_count,
    total AS click_count,
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN added IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM user_ad_totals
