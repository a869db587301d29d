SELECT
    try_cast(pieces[1] AS DATE) AS click_date,
    pieces[2] AS area,
    pieces[4] AS ad_id,
    sum(stored)::BIGINT AS click_count,
    count(*) AS city_count
FROM counters
WHERE hash_name = 'date:area:city:ads'
    AND len(pieces) = 4 AND NOT list_contains(pieces, '') AND stored IS NOT NULL
    AND pieces[1] ~ '^\d{4}-\d\d-\d\d$' AND pieces[1] >= '0001' AND click_date IS NOT NULL
GROUP BY ALL
