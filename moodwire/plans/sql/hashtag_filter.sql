SELECT status_id, received_at FROM statuses
WHERE coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
