SELECT status_id, received_at FROM statuses
WHERE coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false)
