SELECT
    condition_id,
    status,
    if(status = 'ok', start_at, NULL) AS start_at,
    if(status = 'ok', end_before, NULL) AS end_before,
    if(status = 'ok', [m FOR m, i IN moves IF list_position(moves, m) = i], NULL) AS flow_pairs
FROM conditions
