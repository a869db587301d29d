WITH RECURSIVE baskets AS (
    SELECT list_distinct(order_categories) AS basket
    FROM actions
    WHERE kind = 'order' AND len(order_categories) > 0
),
subsets AS (
    SELECT basket, []::BIGINT[] AS ids FROM baskets
    UNION ALL
    SELECT basket, list_append(ids, id)
    FROM (SELECT *, unnest(basket) AS id FROM subsets)
    WHERE id > coalesce(ids[-1], -1)
    QUALIFY count(*) OVER (PARTITION BY ids, id) * 100
        >= greatest(1000, (SELECT count(*) FROM baskets))
)
SELECT
    array_to_string(ids, ',') AS category_ids,
    len(ids)::INT AS set_size,
    count(*) AS basket_count
FROM subsets
WHERE len(ids) > 0
GROUP BY ids
