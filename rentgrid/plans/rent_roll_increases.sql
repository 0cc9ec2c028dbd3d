-- uses: summarized_rent_roll, future_rent_steps
WITH j AS (
  SELECT s.*, f.effective_date AS step_date, f.amount AS step_amount, f.step_count
  FROM summarized_rent_roll s LEFT JOIN future_rent_steps f ON f.lease_id = s.lease_id AND f.unit_id = s.unit_id),
d AS (SELECT unit_id, greatest(coalesce(max(step_count), 1), 1) AS dv FROM j GROUP BY unit_id),
cnt AS (SELECT unit_id, count(lease_id) AS n FROM summarized_rent_roll GROUP BY unit_id)
SELECT j.property_id, j.unit_id, j.unit_name, j.lease_id, j.tenant, j.area,
  CASE WHEN j.lease_id IS NULL THEN j.area ELSE j.area / (cnt.n * d.dv) END AS allocated_area,
  d.dv AS step_divisor, j.monthly_rent / d.dv AS monthly_rent_share,
  CASE WHEN j.area = 0 THEN 0.0 ELSE j.annual_rent / j.area END AS current_annual_rate,
  j.step_date, j.step_amount
FROM j JOIN d ON d.unit_id = j.unit_id JOIN cnt ON cnt.unit_id = j.unit_id
