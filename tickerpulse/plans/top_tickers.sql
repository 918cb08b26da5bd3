SELECT (row_number() OVER (ORDER BY count DESC, ticker))::INTEGER AS rank, ticker, count, mean_score
FROM (
  SELECT ticker, count(*) AS count, avg(sentiment_score::DOUBLE) AS mean_score
  FROM current WHERE ticker IS NOT NULL GROUP BY ticker)
ORDER BY count DESC, ticker
LIMIT 10
