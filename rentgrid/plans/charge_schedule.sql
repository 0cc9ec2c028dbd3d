-- uses: active_lease_units, live_units, live_lease_recurring_charges, live_lease_recurring_charge_amounts
WITH a AS (
  SELECT am.id AS amount_id, am.recurring_charge_id AS charge_id, am.amount, am.frequency, am.effective_date,
         c.lease_id, c.unit_id, c.order_entry_item_id AS item_id,
         max(CASE WHEN am.effective_date <= DATE '{D}' THEN am.effective_date END) OVER (PARTITION BY c.id) AS cur
  FROM live_lease_recurring_charge_amounts am JOIN live_lease_recurring_charges c ON c.id = am.recurring_charge_id),
r AS (
  SELECT p.lease_id, p.unit_id, a.charge_id, a.amount_id, a.item_id, a.amount, a.frequency, a.effective_date,
    CASE WHEN a.effective_date > DATE '{D}' THEN 'Future' WHEN a.effective_date = a.cur THEN 'Current'
         WHEN a.effective_date IS NOT NULL THEN 'Historical' END AS label,
    a.amount * CASE a.frequency WHEN 'Monthly' THEN 12.0 WHEN 'Weekly' THEN 52.0 WHEN 'Bi-weekly' THEN 26.0
      WHEN 'Quarterly' THEN 4.0 WHEN 'Semi-annually' THEN 2.0 ELSE 1.0 END AS annual_amount,
    u.total_square_footage AS base
  FROM active_lease_units p
  LEFT JOIN a ON a.lease_id = p.lease_id AND a.unit_id = p.unit_id
  LEFT JOIN live_units u ON u.id = p.unit_id),
m AS (
  SELECT *, CASE WHEN frequency IN ('Monthly', 'Weekly', 'Bi-weekly', 'Quarterly', 'Semi-annually', 'Annually')
                 THEN annual_amount / 12.0 ELSE amount END AS monthly_amount,
    CASE WHEN round(base) IS NULL OR round(base) = 0 THEN 1.0 ELSE round(base) END AS dv
  FROM r)
SELECT lease_id, unit_id, charge_id, amount_id, item_id, amount, frequency, effective_date, label, annual_amount,
  monthly_amount, annual_amount / dv AS annual_per_area, monthly_amount / dv AS monthly_per_area
FROM m
