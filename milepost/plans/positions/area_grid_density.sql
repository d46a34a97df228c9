SELECT area_id, floor((lon::DOUBLE - west) / step_lon)::INT AS x, floor((north - lat::DOUBLE) / step_lat)::INT AS y,
       count(*) AS fixes
FROM car_positions JOIN geo_areas ON lon::DOUBLE BETWEEN west AND east AND lat::DOUBLE BETWEEN south AND north
WHERE west BETWEEN -180 AND 180 AND east BETWEEN -180 AND 180
  AND south BETWEEN -180 AND 180 AND north BETWEEN -180 AND 180
  AND step_lon BETWEEN 0.000001 AND 360 AND step_lat BETWEEN 0.000001 AND 360
GROUP BY area_id, x, y
