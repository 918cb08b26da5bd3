SELECT partition, "offset", created_at, text,
       list_sort(list_distinct(list_filter(tickers, lambda t: list_contains(w.syms, t)))) AS tracked
FROM timed, (SELECT list(symbol) AS syms FROM (
               SELECT symbol FROM listing WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
               ORDER BY market_cap DESC, symbol LIMIT 250)) w
WHERE text IS NOT NULL AND len(list_filter(tickers, lambda t: list_contains(w.syms, t))) > 0
