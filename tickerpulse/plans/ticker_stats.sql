SELECT ticker, count(*) AS count, count(sentiment_score) AS scored,
       avg(sentiment_score::DOUBLE) AS mean_score
FROM current WHERE ticker IS NOT NULL
GROUP BY ticker
