SELECT ticker, mean_score, sentiment_score,
       CASE WHEN sentiment_score >= 0.3 THEN 'positive'
            WHEN sentiment_score <= -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment,
       CASE WHEN sentiment_score >= 0.3 THEN 'rgba(0, 255, 0, 1)'
            WHEN sentiment_score <= -0.3 THEN 'rgba(255, 0, 0, 1)'
            ELSE 'rgba(202, 179, 136, 1)' END AS border_colour,
       CASE WHEN sentiment_score >= 0.3 THEN 'rgba(0, 255, 0, 0.2)'
            WHEN sentiment_score <= -0.3 THEN 'rgba(255, 0, 0, 0.2)'
            ELSE 'rgba(202, 179, 136, 0.2)' END AS background_colour
FROM (
  SELECT ticker, mean_score, round_even(mean_score * 1000, 0) / 1000 AS sentiment_score
  FROM (SELECT ticker, avg(sentiment_score::DOUBLE) AS mean_score
        FROM current WHERE ticker IS NOT NULL GROUP BY ticker))
