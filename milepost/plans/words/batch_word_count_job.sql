SELECT CASE WHEN raw_line LIKE '"%' THEN replace(regexp_replace(raw_line, '^"|"$', '', 'g'), '""', '"')
            ELSE raw_line END AS word,
       count(*) AS count
FROM word_lines
WHERE regexp_full_match(raw_line, '[^",\r\n]+|"([^"\r\n]|"")*"')
GROUP BY word
