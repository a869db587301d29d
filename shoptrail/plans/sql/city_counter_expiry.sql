SELECT
    hash_name,
    hash_field,
    hash_value,
    CASE
        WHEN hash_name = 'date:area:city:ads'
            AND regexp_matches(hash_field, '^\d{4}-\d\d-\d\d:')
            AND hash_field >= '0001' AND hash_field < '2024-03-23'
        THEN try_cast(hash_field[:10] AS DATE)
    END AS archived_day
FROM counter_store
