WITH RECURSIVE density AS (
    SELECT floor((lon::DOUBLE + 74.05) / 0.0014)::INT AS x, floor((41 - lat::DOUBLE) / 0.00125)::INT AS y,
           count(*) AS fixes
    FROM car_positions
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
    GROUP BY x, y
), busy AS MATERIALIZED (
    SELECT *, x + 250 * y AS cell_id FROM density WHERE fixes > (SELECT avg(fixes) FROM density)
), touching AS MATERIALIZED (
    SELECT a.cell_id, b.cell_id AS neighbour
    FROM busy a JOIN busy b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
), reached AS (
    SELECT cell_id AS origin, cell_id FROM touching GROUP BY cell_id HAVING min(neighbour) = cell_id
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell_id)
), labelled AS (
    SELECT cell_id, min(origin) AS region_id FROM reached GROUP BY cell_id
)
SELECT cell_id, fixes, region_id, count(*) OVER (PARTITION BY region_id) AS region_cells,
       (sum(fixes) OVER (PARTITION BY region_id))::BIGINT AS region_fixes
FROM busy JOIN labelled USING (cell_id)
