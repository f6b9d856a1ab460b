SELECT status_id, received_at, created_at, CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS created_sec, text
FROM statuses
