SELECT partition, "offset", event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM timed
WHERE event_time IS NOT NULL AND (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 3600
