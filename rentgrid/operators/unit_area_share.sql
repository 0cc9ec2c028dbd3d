-- uses: unit_area_as_of
SELECT a.unit_id, a.property_id, a.area, p.property_area,
       CASE WHEN p.property_area = 0 THEN 0.0 ELSE a.area / p.property_area * 100 END AS share_pct
FROM unit_area_as_of a
LEFT JOIN (SELECT property_id, sum(area) AS property_area FROM unit_area_as_of GROUP BY property_id) p
  ON p.property_id = a.property_id
