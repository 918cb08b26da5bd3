SELECT ticker, count(*) AS posts, min(event_time) AS first_seen
FROM post_tickers WHERE ticker NOT IN (SELECT symbol FROM listing)
GROUP BY ticker
