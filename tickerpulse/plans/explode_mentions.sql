SELECT partition, "offset", (generate_subscripts(tickers, 1) - 1)::INTEGER AS pos, unnest(tickers) AS ticker
FROM timed WHERE text IS NOT NULL
