SELECT status_id, created_at, received_at, epoch_us(received_at) - epoch_us(created_at) AS lag_us
FROM statuses WHERE epoch_us(received_at) - epoch_us(created_at) > 60000000
