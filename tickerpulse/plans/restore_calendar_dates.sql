SELECT event_time, event_time::DATE AS post_date, first_write, candidates::INTEGER AS candidates,
       ticker, sentiment_score, cleaned_tweet, text
FROM (
  SELECT year, month, day, hour, minute, second, cleaned_tweet, ticker, sentiment_score, text, first_write,
         max(t) AS event_time, count(t) AS candidates
  FROM (
    SELECT *, min(write_time) OVER key AS first_write,
           row_number() OVER (key ORDER BY write_time DESC, text DESC NULLS LAST, sentiment_score DESC NULLS LAST) AS rn
    FROM mentions
    WINDOW key AS (PARTITION BY year, month, day, hour, minute, second, cleaned_tweet, ticker)) AS m
  JOIN (SELECT d::DATE AS date FROM generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY) AS s(d))
    ON year(date) = year AND month(date) = month AND isodow(date) = day
  CROSS JOIN LATERAL (
    SELECT date + to_hours(hour) + to_minutes(minute) + to_seconds(second) AS t) AS times
  WHERE rn = 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND second BETWEEN 0 AND 59
    AND t::TIMESTAMPTZ <= first_write
  GROUP BY year, month, day, hour, minute, second, cleaned_tweet, ticker, sentiment_score, text, first_write)
