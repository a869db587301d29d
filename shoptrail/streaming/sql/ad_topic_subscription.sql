SELECT
    epoch_ms(arrived_ms)::DATE AS arrival_date,
    count(*) AS published_count,
    if(arrival_date = min(arrival_date) OVER (), 0, count(*)) AS received_count
FROM messages
GROUP BY arrival_date
