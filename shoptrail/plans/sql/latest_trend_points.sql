SELECT
    ad_id,
    list(bucket ORDER BY bucket) AS bucket_starts_ms,
    list(n ORDER BY bucket) AS click_counts
FROM (
    SELECT ad_id, click_ms // 10000 * 10000 AS bucket, count(*) AS n
    FROM clicks
    GROUP BY ad_id, bucket
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY bucket DESC) <= 6
)
GROUP BY ad_id
