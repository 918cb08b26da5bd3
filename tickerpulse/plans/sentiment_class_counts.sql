SELECT ticker,
       count(*) FILTER (WHERE sentiment_score::DOUBLE >= 0.3) AS positive,
       count(*) FILTER (WHERE sentiment_score::DOUBLE > -0.3 AND sentiment_score::DOUBLE < 0.3) AS neutral,
       count(*) FILTER (WHERE sentiment_score::DOUBLE <= -0.3) AS negative,
       count(*) FILTER (WHERE sentiment_score IS NULL) AS unscored,
       count(*) AS total
FROM current WHERE ticker IS NOT NULL
GROUP BY ticker
