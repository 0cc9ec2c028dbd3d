-- uses: occupancy_detail
WITH c AS (SELECT unit_class, count(DISTINCT unit_id) AS n FROM occupancy_detail GROUP BY unit_class)
SELECT count(DISTINCT unit_id) AS units,
  (SELECT list(struct_pack(unit_class := unit_class, units := n) ORDER BY unit_class ASC NULLS FIRST) FROM c) AS units_by_class,
  sum(allocated_occupied_area) AS occupied_area, sum(allocated_vacant_area) AS vacant_area,
  sum(allocated_occupied_area) * 100.0 / nullif(sum(allocated_occupied_area) + sum(allocated_vacant_area), 0) AS occupied_pct,
  coalesce(sum(rent), 0) AS rent, coalesce(sum(other), 0) AS other
FROM occupancy_detail
