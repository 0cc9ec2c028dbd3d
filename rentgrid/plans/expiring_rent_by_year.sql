-- uses: summarized_rent_roll
WITH r AS (SELECT *, CAST(year(lease_end) AS INTEGER) AS end_year FROM summarized_rent_roll WHERE lease_id IS NOT NULL),
p AS (SELECT property_id, sum(annual_rent) AS total FROM r GROUP BY property_id)
SELECT r.property_id, r.end_year, count(*) AS lease_units, sum(r.annual_rent) AS annual_rent,
  sum(r.allocated_area) AS allocated_area,
  CASE WHEN any_value(p.total) = 0 THEN NULL ELSE sum(r.annual_rent) * 100.0 / any_value(p.total) END AS rent_share_pct
FROM r JOIN p ON p.property_id = r.property_id GROUP BY r.property_id, r.end_year
