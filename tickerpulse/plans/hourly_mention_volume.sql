SELECT ticker, date_trunc('hour', event_time) AS hour_start, count(*) AS posts
FROM post_tickers GROUP BY ALL
