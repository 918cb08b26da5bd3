SELECT year, month, day, count(*) AS rows,
       count(DISTINCT (hour, minute, second, cleaned_tweet, ticker)) AS keys,
       count(*) - count(DISTINCT (hour, minute, second, cleaned_tweet, ticker)) AS superseded,
       count(DISTINCT (hour, minute, second, cleaned_tweet)) AS posts,
       count(DISTINCT ticker) AS tickers,
       min(write_time) AS first_write, max(write_time) AS last_write
FROM mentions
GROUP BY year, month, day
