SELECT arg_min(partition, (timestamp, partition, "offset")) AS partition,
       arg_min("offset", (timestamp, partition, "offset")) AS "offset",
       min(timestamp) AS broker_time,
       count(DISTINCT (partition, "offset")) AS copies, value
FROM messages WHERE value IS NOT NULL
GROUP BY value
