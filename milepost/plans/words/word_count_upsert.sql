SELECT word, count(*) AS count, max(seq) AS last_seq
FROM (
    SELECT seq, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM text_lines
)
GROUP BY word
