WITH bounded AS (
    SELECT *, (east - west) * (north - south) AS size
    FROM geo_areas
    WHERE isfinite(west) AND isfinite(east) AND isfinite(south) AND isfinite(north)
)
SELECT seq, count(a.area_id)::INT AS areas, first(a.area_id ORDER BY size, a.area_id) AS area_id,
       first(area_name ORDER BY size, a.area_id) AS area_name
FROM car_positions LEFT JOIN bounded a ON lon::DOUBLE BETWEEN west AND east AND lat::DOUBLE BETWEEN south AND north
GROUP BY seq
