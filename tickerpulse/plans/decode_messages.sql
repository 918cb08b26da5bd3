SELECT partition, "offset", broker_time, created_at, text FROM dec
