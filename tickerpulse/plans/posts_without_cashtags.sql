SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, count(*) AS posts,
       count(*) FILTER (WHERE len(tickers) = 0) AS untagged,
       count(*) FILTER (WHERE len(tickers) = 0) / count(*) AS share
FROM posts GROUP BY ALL
