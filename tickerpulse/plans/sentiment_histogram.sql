SELECT year, month, bin, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, least(floor(sentiment_score::DOUBLE * 10), 9)::INTEGER AS bin
      FROM current WHERE sentiment_score IS NOT NULL)
GROUP BY year, month, bin
