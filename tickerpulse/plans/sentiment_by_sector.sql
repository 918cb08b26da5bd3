SELECT c.year, c.month, l.sector, count(*) AS mentions, count(DISTINCT c.ticker) AS tickers,
       avg(c.sentiment_score::DOUBLE) AS mean_score
FROM current c JOIN listing l ON c.ticker = l.symbol
GROUP BY c.year, c.month, l.sector
