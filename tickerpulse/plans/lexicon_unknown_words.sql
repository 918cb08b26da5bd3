SELECT w AS word, count(*) AS occurrences, count(DISTINCT cleaned_tweet) AS texts
FROM (SELECT cleaned_tweet, lower(unnest(list_filter(regexp_split_to_array(cleaned_tweet,
        '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> ''))) AS w
      FROM (SELECT DISTINCT cleaned_tweet FROM mentions WHERE cleaned_tweet IS NOT NULL))
WHERE w NOT IN (SELECT token FROM lexicon)
GROUP BY w
