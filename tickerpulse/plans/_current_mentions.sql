-- shared prefix: the current mentions, latest write per (second, cleaned text, ticker)
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year, month, day, hour, minute, second, cleaned_tweet, ticker
      ORDER BY write_time DESC, text DESC NULLS LAST, sentiment_score DESC NULLS LAST) AS rn
    FROM mentions)
  WHERE rn = 1)
