SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM documents)
GROUP BY word
