SELECT year, month, day, hour, ticker, count(*) AS count, avg(sentiment_score::DOUBLE) AS mean_score
FROM current WHERE ticker IS NOT NULL
GROUP BY year, month, day, hour, ticker
