WITH tokens AS (
    SELECT date_trunc('hour', ts) AS window_start,
           unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM text_lines
    WHERE ts IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS place,
       word, count(*) AS count
FROM tokens
GROUP BY window_start, word
QUALIFY place <= 10
