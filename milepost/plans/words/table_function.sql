WITH lines AS (
    SELECT seq, regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS words FROM text_lines
), tokens AS (
    SELECT seq, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word FROM lines
)
SELECT seq, word, min(pos) AS first_pos, count(*)::INT AS occurrences
FROM tokens
GROUP BY seq, word
