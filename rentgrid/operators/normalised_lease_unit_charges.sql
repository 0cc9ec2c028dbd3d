-- uses: active_lease_units, current_charge_amounts
WITH f AS (
  SELECT *,
    CASE frequency WHEN 'Monthly' THEN 1.0::DOUBLE WHEN 'Weekly' THEN 52.0::DOUBLE / 12 WHEN 'Bi-weekly' THEN 26.0::DOUBLE / 12
      WHEN 'Quarterly' THEN 4.0::DOUBLE / 12 WHEN 'Semi-annually' THEN 2.0::DOUBLE / 12 WHEN 'Annually' THEN 1.0::DOUBLE / 12
      WHEN 'One Time' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS mf,
    CASE frequency WHEN 'Monthly' THEN 12.0::DOUBLE WHEN 'Weekly' THEN 52.0::DOUBLE WHEN 'Bi-weekly' THEN 26.0::DOUBLE
      WHEN 'Quarterly' THEN 4.0::DOUBLE WHEN 'Semi-annually' THEN 2.0::DOUBLE WHEN 'Annually' THEN 1.0::DOUBLE
      WHEN 'One Time' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS af
  FROM current_charge_amounts)
SELECT a.lease_id, a.unit_id,
  coalesce(sum(CASE WHEN f.is_rent THEN coalesce(f.amount, 0) * f.mf ELSE 0 END), 0) AS monthly_rent,
  coalesce(sum(CASE WHEN NOT f.is_rent THEN coalesce(f.amount, 0) * f.mf ELSE 0 END), 0) AS monthly_other,
  coalesce(sum(CASE WHEN f.is_rent THEN coalesce(f.amount, 0) * f.af ELSE 0 END), 0) AS annual_rent,
  coalesce(sum(CASE WHEN NOT f.is_rent THEN coalesce(f.amount, 0) * f.af ELSE 0 END), 0) AS annual_other
FROM active_lease_units a
LEFT JOIN f ON f.lease_id = a.lease_id AND f.unit_id = a.unit_id
GROUP BY a.lease_id, a.unit_id
