-- uses: lease_expirations, live_properties
SELECT e.end_year, e.property_id, any_value(p.name) AS property_name, count(*) AS lease_units,
  sum(base_area) AS expiring_area, sum(area_pct) AS expiring_pct
FROM lease_expirations e LEFT JOIN live_properties p ON p.id = e.property_id
GROUP BY e.end_year, e.property_id
