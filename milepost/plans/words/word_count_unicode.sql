SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{Nd}_]+')) AS word
    FROM text_lines
)
GROUP BY word
