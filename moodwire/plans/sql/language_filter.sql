SELECT status_id, received_at FROM statuses WHERE lang = 'en'
