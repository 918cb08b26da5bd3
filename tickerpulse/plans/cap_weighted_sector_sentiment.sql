SELECT l.sector, count(*) AS tickers, sum(l.market_cap) AS cap,
       sum(l.market_cap * t.mean_t) / sum(l.market_cap) AS weighted_score
FROM (SELECT ticker, avg(sentiment_score::DOUBLE) AS mean_t FROM current
      WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(sentiment_score) > 0) t
JOIN listing l ON t.ticker = l.symbol
WHERE l.market_cap IS NOT NULL AND NOT isnan(l.market_cap) AND l.market_cap > 0
GROUP BY l.sector
