-- uses: occupancy_detail
WITH bc AS (
  SELECT property_id, list(struct_pack(unit_class := unit_class, units := n) ORDER BY unit_class ASC NULLS FIRST) AS units_by_class
  FROM (SELECT property_id, unit_class, count(DISTINCT unit_id) AS n FROM occupancy_detail GROUP BY property_id, unit_class)
  GROUP BY property_id),
t AS (
  SELECT property_id, count(DISTINCT unit_id) AS units, sum(allocated_occupied_area) AS occupied_area,
    sum(allocated_vacant_area) AS vacant_area, coalesce(sum(rent), 0) AS rent, coalesce(sum(other), 0) AS other
  FROM occupancy_detail GROUP BY property_id)
SELECT t.property_id, t.units, bc.units_by_class, t.occupied_area, t.vacant_area,
  CASE WHEN t.occupied_area + t.vacant_area = 0 THEN NULL ELSE t.occupied_area * 100.0 / (t.occupied_area + t.vacant_area) END AS occupied_pct,
  t.rent, t.other
FROM t JOIN bc ON bc.property_id = t.property_id
