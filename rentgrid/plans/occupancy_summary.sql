-- uses: occupancy_detail, live_leases
WITH r AS (SELECT d.*, l.status FROM occupancy_detail d LEFT JOIN live_leases l ON l.id = d.lease_id),
pu AS (SELECT property_id, unit_name, unit_class, unit_id, any_value(area) AS area,
         bool_or(status = 'current') AS cur, sum(rent) AS rent, sum(other) AS other
       FROM r GROUP BY property_id, unit_name, unit_class, unit_id)
SELECT property_id, unit_name, unit_class, count(*) AS units, sum(area) AS area,
  sum(CASE WHEN cur THEN area ELSE 0.0 END) AS occupied_area,
  coalesce(sum(rent), 0) AS rent, coalesce(sum(other), 0) AS other
FROM pu GROUP BY property_id, unit_name, unit_class
