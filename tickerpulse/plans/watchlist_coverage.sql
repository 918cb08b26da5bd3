SELECT w.rank, w.symbol, coalesce(s.posts, 0) AS posts, s.first_seen, s.last_seen
FROM (SELECT (row_number() OVER (ORDER BY market_cap DESC, symbol))::INTEGER AS rank, symbol
      FROM listing WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
      ORDER BY market_cap DESC, symbol LIMIT 250) w
LEFT JOIN (SELECT ticker, count(*) AS posts, min(event_time) AS first_seen, max(event_time) AS last_seen
           FROM post_tickers GROUP BY ticker) s ON s.ticker = w.symbol
