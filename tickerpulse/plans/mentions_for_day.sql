SELECT year, month, day, hour, minute, second, ticker, sentiment_score, cleaned_tweet, text, write_time
FROM mentions WHERE year = 2024 AND month = 2 AND day = 3
