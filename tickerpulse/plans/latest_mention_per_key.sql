SELECT year, month, day, hour, minute, second, ticker, sentiment_score, cleaned_tweet, text, write_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, month, day, hour, minute, second, cleaned_tweet
    ORDER BY write_time DESC, ticker DESC NULLS LAST, text DESC NULLS LAST,
             sentiment_score DESC NULLS LAST) AS rn
  FROM mentions)
WHERE rn = 1
