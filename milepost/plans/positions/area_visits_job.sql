WITH numbered AS (
    SELECT seq, car_id, ts, lon::DOUBLE AS lon, lat::DOUBLE AS lat,
           row_number() OVER (PARTITION BY car_id ORDER BY ts, seq) AS fix_no
    FROM car_positions
    WHERE car_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND (lon != 0 OR lat != 0)
), inside AS (
    SELECT area_id, car_id, seq, ts, fix_no,
           fix_no - lag(fix_no) OVER visit > 1 OR epoch_us(ts) - lag(epoch_us(ts)) OVER visit > 600000000 AS opens
    FROM numbered JOIN geo_areas ON lon BETWEEN west AND east AND lat BETWEEN south AND north
    WHERE isfinite(west) AND isfinite(east) AND isfinite(south) AND isfinite(north)
    WINDOW visit AS (PARTITION BY area_id, car_id ORDER BY fix_no)
), labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY area_id, car_id ORDER BY fix_no) AS visit_no FROM inside
)
SELECT area_id, car_id, arg_min(seq, fix_no) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS dwell_seconds, count(*) AS fixes
FROM labelled
GROUP BY area_id, car_id, visit_no
