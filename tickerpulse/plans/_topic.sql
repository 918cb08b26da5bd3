-- shared prefix: distinct topic records, decoded posts, event time and cashtags
WITH rec AS (
  SELECT partition, "offset", any_value(timestamp) AS broker_time, any_value(value) AS value
  FROM messages GROUP BY partition, "offset"),
dec AS (
  SELECT partition, "offset", broker_time, value, v,
         json_extract_string(CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                                  THEN v END, '$.created_at') AS created_at,
         json_extract_string(CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                                  THEN v END, '$.text') AS text
  FROM (SELECT *, decode(value) AS v FROM rec)),
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_at,
              '[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS event_time,
         list_transform(
           list_filter(
             regexp_split_to_array(text, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
             lambda x: regexp_full_match(x, '\$\p{L}+')),
           lambda x: upper(x[2:])) AS tickers
  FROM dec),
posts AS (
  SELECT created_at, text, any_value(event_time) AS event_time, any_value(tickers) AS tickers
  FROM timed WHERE text IS NOT NULL AND event_time IS NOT NULL
  GROUP BY created_at, text),
post_tickers AS (
  SELECT created_at, text, event_time, unnest(list_distinct(tickers)) AS ticker FROM posts)
