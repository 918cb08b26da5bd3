WITH firsts AS (
  SELECT ticker, write_time, sentiment_score::DOUBLE AS score FROM (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (
      PARTITION BY year, month, day, hour, minute, second, cleaned_tweet, ticker
      ORDER BY write_time, text DESC NULLS LAST, sentiment_score DESC NULLS LAST) = 1)
  WHERE ticker IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)),
moods AS (
  SELECT ticker, alert_time, count(*) AS mentions, avg(score) AS mean_score
  FROM (SELECT ticker, score, date_trunc('hour', write_time) + to_hours(k) AS alert_time
        FROM firsts CROSS JOIN generate_series(1, 24) AS s(k))
  WHERE alert_time <= (SELECT max(write_time) FROM mentions)
  GROUP BY ticker, alert_time HAVING count(*) >= 5),
classes AS (
  SELECT *, CASE WHEN round_even(mean_score * 1000, 0) / 1000 >= 0.3 THEN 'positive'
                 WHEN round_even(mean_score * 1000, 0) / 1000 <= -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM moods)
SELECT ticker, alert_time, old_sentiment, sentiment, mentions, mean_score
FROM (SELECT *, lag(sentiment) OVER (PARTITION BY ticker ORDER BY alert_time) AS old_sentiment FROM classes)
WHERE old_sentiment <> sentiment
