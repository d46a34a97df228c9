WITH lines AS (
    SELECT seq, regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS words FROM text_lines
), tokens AS (
    SELECT seq, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word FROM lines
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM tokens
)
SELECT seq, pos, word, count, '单词：' || word || '，数量:' || count AS text_line
FROM counted
