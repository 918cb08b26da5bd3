SELECT ticker, count(*) AS posts, count(*) FILTER (WHERE starts_with(text, 'RT @')) AS retweets,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) / count(*) AS share
FROM post_tickers GROUP BY ticker
