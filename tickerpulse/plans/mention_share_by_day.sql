SELECT d.date, d.ticker, d.posts, t.day_posts, d.posts / t.day_posts AS share
FROM (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, ticker, count(*) AS posts FROM post_tickers GROUP BY ALL) d
JOIN (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, count(*) AS day_posts FROM posts
      WHERE len(tickers) > 0 GROUP BY ALL) t USING (date)
