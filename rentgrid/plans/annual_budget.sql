-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_recurring_charges, live_lease_recurring_charge_amounts
WITH spine AS (SELECT i + 1 AS k, (DATE '{B}' + INTERVAL (i) MONTH)::DATE AS m FROM range(12) r(i)),
c AS (
  SELECT a.id AS amount_id, a.amount, a.frequency, a.effective_date, ch.id AS charge_id, ch.lease_id, ch.unit_id,
         ch.order_entry_item_id AS item_id, ch.terminate_date, u.property_id, l."end" AS lease_end
  FROM live_lease_recurring_charge_amounts a
  JOIN live_lease_recurring_charges ch ON ch.id = a.recurring_charge_id
  JOIN live_units u ON u.id = ch.unit_id
  JOIN live_properties p ON p.id = u.property_id
  JOIN live_leases l ON l.id = ch.lease_id
  JOIN live_tenants t ON t.id = l.primaryTenantId
  WHERE l.status IS NOT NULL AND l.month_to_month IS NOT NULL
    AND (ch.terminate_date IS NULL OR ch.terminate_date >= DATE '{B}')
    AND a.effective_date <= (DATE '{B}' + INTERVAL 12 MONTH)::DATE
    AND (l."end" IS NULL OR a.effective_date <= l."end")),
x AS (
  SELECT c.*, s.k, s.m,
    row_number() OVER (PARTITION BY c.lease_id, c.item_id, s.m
                       ORDER BY c.effective_date DESC, c.amount DESC NULLS LAST, c.unit_id, c.charge_id) AS rn
  FROM c JOIN spine s ON c.effective_date <= s.m
   AND (c.terminate_date IS NULL OR date_trunc('month', c.terminate_date) >= date_trunc('month', s.m))),
y AS (SELECT *, CASE WHEN day(last_day(m)) >= 30 THEN day(last_day(m)) END AS len FROM x WHERE rn = 1),
v AS (
  SELECT *,
    CASE WHEN frequency = 'Annually' THEN amount / 12.0
         WHEN len IS NOT NULL AND date_trunc('month', lease_end) = date_trunc('month', m)
           THEN CASE WHEN day(lease_end) = 31 THEN amount ELSE amount * day(lease_end) / len END
         WHEN len IS NOT NULL AND date_trunc('month', terminate_date) = date_trunc('month', m)
           THEN CASE WHEN day(terminate_date) = 31 THEN amount ELSE amount * day(terminate_date) / len END
         WHEN len IS NOT NULL AND date_trunc('month', effective_date) = date_trunc('month', m)
           THEN CASE WHEN day(effective_date) = 1 THEN amount ELSE amount * (len - day(effective_date) + 1) / len END
         ELSE amount END AS value
  FROM y),
r AS (SELECT *, CAST(round(CAST(value AS DECIMAL(38, 8)), 2) AS DECIMAL(18, 2)) AS cents FROM v),
g AS (
  SELECT item_id, lease_id, property_id,
    coalesce(sum(cents) FILTER (WHERE k = 1), 0) AS month_01, coalesce(sum(cents) FILTER (WHERE k = 2), 0) AS month_02,
    coalesce(sum(cents) FILTER (WHERE k = 3), 0) AS month_03, coalesce(sum(cents) FILTER (WHERE k = 4), 0) AS month_04,
    coalesce(sum(cents) FILTER (WHERE k = 5), 0) AS month_05, coalesce(sum(cents) FILTER (WHERE k = 6), 0) AS month_06,
    coalesce(sum(cents) FILTER (WHERE k = 7), 0) AS month_07, coalesce(sum(cents) FILTER (WHERE k = 8), 0) AS month_08,
    coalesce(sum(cents) FILTER (WHERE k = 9), 0) AS month_09, coalesce(sum(cents) FILTER (WHERE k = 10), 0) AS month_10,
    coalesce(sum(cents) FILTER (WHERE k = 11), 0) AS month_11, coalesce(sum(cents) FILTER (WHERE k = 12), 0) AS month_12
  FROM r GROUP BY item_id, lease_id, property_id)
SELECT g.item_id, g.lease_id, g.property_id, l.name AS lease_name, p.department AS department_id,
  p.property_location_id AS location_id, t.tenant_id AS customer_id, t.vendor_id, p.class_id,
  month_01, month_02, month_03, month_04, month_05, month_06, month_07, month_08, month_09, month_10, month_11, month_12
FROM g JOIN live_leases l ON l.id = g.lease_id
JOIN live_tenants t ON t.id = l.primaryTenantId
JOIN live_properties p ON p.id = g.property_id
