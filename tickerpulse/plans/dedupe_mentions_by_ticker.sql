SELECT year, month, day, hour, minute, second, ticker, sentiment_score, cleaned_tweet, text, write_time
FROM current
