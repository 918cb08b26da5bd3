SELECT rank, ticker, count, mean_score, round_even(mean_score * 1000, 0) / 1000 AS sentiment_score,
       CASE WHEN round_even(mean_score * 1000, 0) / 1000 >= 0.3 THEN 'positive'
            WHEN round_even(mean_score * 1000, 0) / 1000 <= -0.3 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, ticker))::INTEGER AS rank, ticker, count, mean_score
  FROM (
    SELECT ticker, count(*) AS count, avg(score) AS mean_score FROM (
      SELECT r.partition, r."offset", unnest(r.tickers) AS ticker, coalesce(s.score, 0.0) AS score
      FROM timed r
      LEFT JOIN (
        SELECT partition, "offset", sum(l.valence)::DOUBLE / sqrt(sum(l.valence)::DOUBLE * sum(l.valence)::DOUBLE + 15) AS score
        FROM (SELECT partition, "offset", unnest(string_split(lower(trim(regexp_replace(text,
                '[!-/:-@\[-`{-~0-9\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')), ' ')) AS word
              FROM timed
              WHERE text IS NOT NULL AND event_time IS NOT NULL) w
        JOIN lexicon l ON l.token = w.word
        GROUP BY partition, "offset") s USING (partition, "offset")
      WHERE r.text IS NOT NULL AND r.event_time IS NOT NULL
        AND year(r.event_time AT TIME ZONE 'UTC') = 2024 AND month(r.event_time AT TIME ZONE 'UTC') = 1
        AND isodow(r.event_time AT TIME ZONE 'UTC') = 1)
    GROUP BY ticker)
  ORDER BY count DESC, ticker LIMIT 10)
