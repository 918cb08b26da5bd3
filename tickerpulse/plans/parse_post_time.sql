SELECT partition, "offset", created_at, event_time,
       year(event_time AT TIME ZONE 'UTC')::INTEGER AS year,
       month(event_time AT TIME ZONE 'UTC')::INTEGER AS month,
       isodow(event_time AT TIME ZONE 'UTC')::INTEGER AS day,
       hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour,
       minute(event_time AT TIME ZONE 'UTC')::INTEGER AS minute,
       second(event_time AT TIME ZONE 'UTC')::INTEGER AS second
FROM timed WHERE created_at IS NOT NULL
