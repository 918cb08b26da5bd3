SELECT a AS ticker_a, b AS ticker_b, count(*) AS posts FROM (
  SELECT x.ticker AS a, y.ticker AS b
  FROM post_tickers x JOIN post_tickers y
    ON x.created_at = y.created_at AND x.text = y.text AND x.ticker < y.ticker)
GROUP BY ALL
