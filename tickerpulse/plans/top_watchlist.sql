SELECT (row_number() OVER (ORDER BY market_cap DESC, symbol))::INTEGER AS rank, symbol,
       '$' || symbol AS tag, market_cap
FROM listing WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
ORDER BY market_cap DESC, symbol
LIMIT 250
