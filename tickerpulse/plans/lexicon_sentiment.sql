SELECT t.cleaned_tweet, len(t.ws)::INTEGER AS words, coalesce(m.matched, 0)::INTEGER AS matched,
       coalesce(m.s, 0)::DECIMAL(12,1) AS s,
       coalesce(m.s, 0)::DOUBLE / sqrt(coalesce(m.s, 0)::DOUBLE * coalesce(m.s, 0)::DOUBLE + 15) AS raw_score,
       round_even(coalesce(m.s, 0)::DOUBLE / sqrt(coalesce(m.s, 0)::DOUBLE * coalesce(m.s, 0)::DOUBLE + 15) * 10000, 0) / 10000 AS score
FROM (SELECT cleaned_tweet,
             list_filter(regexp_split_to_array(cleaned_tweet, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS ws
      FROM (SELECT DISTINCT cleaned_tweet FROM mentions WHERE cleaned_tweet IS NOT NULL)) t
LEFT JOIN (
  SELECT cleaned_tweet, count(*) AS matched, sum(l.valence) AS s
  FROM (SELECT cleaned_tweet, lower(unnest(list_filter(regexp_split_to_array(cleaned_tweet,
          '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> ''))) AS w
        FROM (SELECT DISTINCT cleaned_tweet FROM mentions WHERE cleaned_tweet IS NOT NULL)) x
  JOIN lexicon l ON l.token = x.w
  GROUP BY cleaned_tweet) m USING (cleaned_tweet)
