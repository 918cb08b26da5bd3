SELECT ticker, min(event_time) AS first_seen,
       arg_min(partition, (event_time, partition, "offset")) AS partition,
       arg_min("offset", (event_time, partition, "offset")) AS "offset",
       arg_min(text, (event_time, partition, "offset")) AS text
FROM (SELECT partition, "offset", event_time, text, unnest(list_distinct(tickers)) AS ticker
      FROM timed WHERE text IS NOT NULL AND event_time IS NOT NULL)
GROUP BY ticker
