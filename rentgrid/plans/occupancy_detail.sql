-- uses: live_properties, live_units, live_lease_deposits, active_lease_units, unit_area_share, current_charge_amounts
WITH u AS (
  SELECT u.id AS unit_id, u.property_id, u.name AS unit_name, u.unit_class, s.area, s.property_area
  FROM live_units u JOIN live_properties p ON p.id = u.property_id JOIN unit_area_share s ON s.unit_id = u.id),
cnt AS (SELECT unit_id, count(*) AS n FROM active_lease_units GROUP BY unit_id),
mult AS (SELECT lease_id, count(DISTINCT coalesce(refundable, false)) AS k FROM live_lease_deposits GROUP BY lease_id),
ch AS (SELECT lease_id, unit_id,
         sum(CASE WHEN is_rent THEN amount ELSE 0 END) AS rent,
         sum(CASE WHEN NOT is_rent THEN amount ELSE 0 END) AS other
       FROM current_charge_amounts GROUP BY lease_id, unit_id),
r AS (
  SELECT u.*, a.lease_id, a.status, coalesce(cnt.n, 0) AS lease_count,
    ch.rent * greatest(coalesce(mult.k, 1), 1) AS rent, ch.other * greatest(coalesce(mult.k, 1), 1) AS other
  FROM u LEFT JOIN active_lease_units a ON a.unit_id = u.unit_id
  LEFT JOIN cnt ON cnt.unit_id = u.unit_id
  LEFT JOIN ch ON ch.lease_id = a.lease_id AND ch.unit_id = a.unit_id
  LEFT JOIN mult ON mult.lease_id = a.lease_id),
f AS (
  SELECT r.*, CASE WHEN lease_id IS NULL THEN 'VACANT' ELSE 'OCCUPIED' END AS occupancy,
    CASE WHEN lease_id IS NOT NULL THEN area ELSE 0.0 END AS occupied_area,
    CASE WHEN lease_id IS NULL THEN area ELSE 0.0 END AS vacant_area,
    CASE WHEN lease_id IS NOT NULL THEN lease_count ELSE 1 END AS dv
  FROM r)
SELECT property_id, unit_id, unit_name, unit_class, lease_id, occupancy, area, occupied_area, vacant_area,
  CASE WHEN property_area = 0 THEN 0.0 ELSE occupied_area * 100.0 / property_area END AS occupied_pct,
  CASE WHEN property_area = 0 THEN 0.0 ELSE vacant_area * 100.0 / property_area END AS vacant_pct,
  occupied_area / dv AS allocated_occupied_area, vacant_area / dv AS allocated_vacant_area,
  (CASE WHEN property_area = 0 THEN 0.0 ELSE occupied_area * 100.0 / property_area END) / dv AS allocated_occupied_pct,
  (CASE WHEN property_area = 0 THEN 0.0 ELSE vacant_area * 100.0 / property_area END) / dv AS allocated_vacant_pct,
  rent, other,
  CASE WHEN area = 0 THEN 0.0 ELSE rent * 12.0 / area END AS annual_rent_rate,
  CASE WHEN area = 0 THEN 0.0 ELSE other * 12.0 / area END AS annual_other_rate
FROM f
