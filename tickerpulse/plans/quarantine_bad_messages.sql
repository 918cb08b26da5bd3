SELECT partition, "offset",
       CASE WHEN value IS NULL OR NOT coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) THEN 'bad_json'
            WHEN text IS NULL THEN 'no_text' ELSE 'bad_time' END AS reason,
       v AS raw
FROM timed WHERE value IS NULL OR NOT coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false)
      OR text IS NULL OR event_time IS NULL
