WITH judged AS (
    SELECT line_id, string_split(raw_line, ',') AS fields,
           CASE WHEN len(fields) <> 4 THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[1], '\d{1,18}') AND regexp_full_match(fields[2], '-?\d{1,9}')
                          AND regexp_full_match(fields[3], '\d{1,15}(\.\d+)?')
                          AND regexp_full_match(fields[4], '\d{1,13}')) THEN 'bad_number'
                WHEN TRY_CAST(fields[2] AS INT) NOT BETWEEN 0 AND 100 THEN 'speed_range'
                ELSE 'ok' END AS status
    FROM telemetry_lines
)
SELECT line_id, status, sound[1]::BIGINT AS car_id, sound[2]::INT AS speed, sound[3]::DOUBLE AS distance,
       make_timestamp(sound[4]::BIGINT * 1000) AS event_time
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS sound FROM judged)
