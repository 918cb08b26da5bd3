WITH hours AS (
  SELECT h AS as_of, year(h) AS y, month(h) AS m, isodow(h) AS d
  FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR) AS s(h)),
shown AS (
  SELECT as_of, ticker, sentiment_score::DOUBLE AS score
  FROM hours JOIN mentions ON year = y AND month = m AND day = d AND write_time < as_of::TIMESTAMPTZ
  WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY as_of, hour, minute, second, cleaned_tweet, ticker
    ORDER BY write_time DESC, text DESC NULLS LAST, sentiment_score DESC NULLS LAST) = 1),
stats AS (
  SELECT as_of, ticker, count(*) AS count, avg(score) FILTER (NOT isnan(score)) AS mean_score
  FROM shown GROUP BY as_of, ticker),
ranked AS (
  SELECT as_of, (row_number() OVER (PARTITION BY as_of ORDER BY count DESC, ticker))::INTEGER AS rank,
         ticker, count, mean_score, round_even(mean_score * 1000, 0) / 1000 AS sentiment_score
  FROM stats)
SELECT *, CASE WHEN sentiment_score >= 0.3 THEN 'positive'
               WHEN sentiment_score <= -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM ranked WHERE rank <= 10
