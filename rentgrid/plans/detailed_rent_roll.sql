-- uses: live_properties, live_units, live_tenants, live_leases, live_lease_deposits, live_lease_recurring_charges, live_lease_recurring_charge_amounts, unit_area_as_of, detailed_active_lease_units
WITH u AS (
  SELECT u.id AS unit_id, u.property_id, p.name AS property_name, u.name AS unit_name, u.available, a.area
  FROM live_units u JOIN live_properties p ON p.id = u.property_id JOIN unit_area_as_of a ON a.unit_id = u.id
  WHERE u.status = 'active'),
pr AS (
  SELECT d.lease_id, d.unit_id, d.shown_start AS start, d.lease_end, l.name AS lease_name, t.name AS tenant
  FROM detailed_active_lease_units d JOIN live_leases l ON l.id = d.lease_id LEFT JOIN live_tenants t ON t.id = l.primaryTenantId),
full_c AS (
  SELECT c.id AS charge_id, c.lease_id, c.unit_id, c.order_entry_item_id AS item_id, a.amount, a.frequency, a.effective_date
  FROM live_lease_recurring_charge_amounts a JOIN live_lease_recurring_charges c ON c.id = a.recurring_charge_id
  WHERE (c.terminate_date IS NULL OR c.terminate_date >= DATE '{D}')
    AND (a.frequency <> 'One Time' OR (a.frequency = 'One Time' AND (DATE '{D}' - a.effective_date) BETWEEN 1 AND 30))),
cd AS (SELECT *, max(CASE WHEN effective_date <= DATE '{D}' THEN effective_date END) OVER (PARTITION BY charge_id) AS cur FROM full_c),
cur AS (SELECT DISTINCT lease_id, unit_id, item_id, amount, frequency, effective_date FROM cd WHERE effective_date = cur),
st AS (SELECT lease_id, unit_id, item_id, effective_date AS next_increase, amount AS next_amount,
         count(*) OVER (PARTITION BY charge_id) AS steps FROM cd WHERE effective_date > cur),
rows AS (
  SELECT DISTINCT u.property_id, u.property_name, u.unit_id, u.unit_name, u.area, u.available, pr.lease_id, pr.lease_name,
    pr.start, pr.lease_end, coalesce(pr.tenant, 'Vacant') AS tenant, cur.item_id, cur.amount, cur.frequency, cur.effective_date,
    CASE WHEN u.area = 0 THEN 0.0 ELSE cur.amount / u.area END AS amount_per_area
  FROM u LEFT JOIN (pr LEFT JOIN cur ON cur.lease_id = pr.lease_id AND cur.unit_id = pr.unit_id) ON pr.unit_id = u.unit_id)
SELECT r.*, st.next_increase, st.next_amount, r.amount / coalesce(st.steps, 1) AS amount_fix, d.invoice_number
FROM rows r
LEFT JOIN st ON st.lease_id = r.lease_id AND st.unit_id = r.unit_id AND st.item_id = r.item_id
LEFT JOIN (SELECT unit_id, invoice_number FROM live_lease_deposits WHERE invoice_number IS NOT NULL) d ON d.unit_id = r.unit_id
