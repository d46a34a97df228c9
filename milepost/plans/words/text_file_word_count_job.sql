WITH tokens AS (
    SELECT batch_no, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM text_lines
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_no) AS count FROM tokens
)
SELECT word, count, batch_no, '单词：' || word || '，数量:' || count AS text_line FROM counted
