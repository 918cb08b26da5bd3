SELECT date, rank, ticker, posts FROM (
  SELECT date, (row_number() OVER (PARTITION BY date ORDER BY posts DESC, ticker))::INTEGER AS rank, ticker, posts
  FROM (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, ticker, count(*) AS posts
        FROM post_tickers GROUP BY ALL))
WHERE rank <= 10
