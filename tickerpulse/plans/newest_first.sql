SELECT row_number() OVER (ORDER BY hour DESC, minute DESC, second DESC, cleaned_tweet ASC NULLS LAST, ticker ASC NULLS LAST) AS seq,
       year, month, day, hour, minute, second, ticker, sentiment_score, cleaned_tweet, text, write_time
FROM current WHERE year = 2024 AND month = 1 AND day = 1
