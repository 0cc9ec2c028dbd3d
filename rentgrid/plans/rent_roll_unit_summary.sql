-- uses: summarized_rent_roll, current_charge_amounts, active_lease_units, live_leases
WITH r AS (SELECT s.*, l.status FROM summarized_rent_roll s LEFT JOIN live_leases l ON l.id = s.lease_id),
per_unit AS (
  SELECT company_id, property_id, unit_name, floor_plan, unit_id, any_value(area) AS area,
         bool_or(status = 'current') AS cur, sum(monthly_rent) AS mr, sum(monthly_other) AS mo
  FROM r GROUP BY company_id, property_id, unit_name, floor_plan, unit_id),
raw AS (
  SELECT c.unit_id,
    sum(CASE WHEN frequency = 'Monthly' THEN coalesce(amount, 0) END) AS rm,
    sum(CASE WHEN frequency = 'Quarterly' THEN coalesce(amount, 0) END) AS rq,
    sum(CASE WHEN frequency = 'Annually' THEN coalesce(amount, 0) END) AS ra
  FROM current_charge_amounts c JOIN active_lease_units a ON a.lease_id = c.lease_id AND a.unit_id = c.unit_id
  GROUP BY c.unit_id)
SELECT company_id, property_id, unit_name, floor_plan, count(*) AS units,
  coalesce(sum(area), 0) AS area, coalesce(sum(CASE WHEN cur THEN area END), 0) AS occupied_area,
  coalesce(sum(mr), 0) AS monthly_rent, coalesce(sum(mo), 0) AS monthly_other,
  coalesce(sum(rm), 0) AS raw_monthly, coalesce(sum(rq), 0) AS raw_quarterly, coalesce(sum(ra), 0) AS raw_annual
FROM per_unit LEFT JOIN raw ON raw.unit_id = per_unit.unit_id
GROUP BY company_id, property_id, unit_name, floor_plan
