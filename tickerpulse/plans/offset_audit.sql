SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS replayed,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM messages GROUP BY partition
