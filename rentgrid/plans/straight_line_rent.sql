-- uses: live_units, live_leases, live_property_charge_controls, live_lease_recurring_charges, live_lease_recurring_charge_amounts
WITH m AS (
  SELECT id AS lease_id, unnest(generate_series(date_trunc('month', start), date_trunc('month', "end"), INTERVAL 1 MONTH))::DATE AS month
  FROM live_leases WHERE status <> 'canceled' AND "end" >= start),
c AS (
  SELECT ch.id, ch.lease_id, ch.terminate_date FROM live_lease_recurring_charges ch JOIN live_units u ON u.id = ch.unit_id
  WHERE EXISTS (SELECT 1 FROM live_property_charge_controls k
                WHERE k.property_id = u.property_id AND k.item_id = ch.order_entry_item_id AND k.base_rent)),
a AS (
  SELECT recurring_charge_id AS id, effective_date AS d,
         amount * CASE frequency WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 WHEN 'Bi-weekly' THEN 26
                                 WHEN 'Quarterly' THEN 4 WHEN 'Semi-annually' THEN 2 WHEN 'Annually' THEN 1 END AS y
  FROM live_lease_recurring_charge_amounts),
r AS (
  SELECT m.lease_id, m.month, c.id, a.y, row_number() OVER (PARTITION BY m.lease_id, m.month, c.id ORDER BY a.d DESC, a.y DESC) AS rn
  FROM m JOIN c ON c.lease_id = m.lease_id AND (c.terminate_date IS NULL OR m.month <= c.terminate_date)
  JOIN a ON a.id = c.id AND a.y IS NOT NULL AND a.d <= last_day(m.month)),
s AS (SELECT lease_id, month, sum(y) / 12 AS rent FROM r WHERE rn = 1 GROUP BY ALL),
f AS (SELECT m.lease_id, m.month, coalesce(s.rent, 0) AS rent FROM m LEFT JOIN s USING (lease_id, month)),
w AS (SELECT lease_id, month, rent, sum(rent) OVER t AS to_date, row_number() OVER t AS n,
             avg(rent) OVER l AS straight, bool_or(rent <> 0) OVER l AS pays
      FROM f WINDOW t AS (PARTITION BY lease_id ORDER BY month), l AS (PARTITION BY lease_id))
SELECT lease_id, month, rent AS contract_rent, to_date AS contract_to_date, straight AS straight_rent, straight * n - to_date AS deferred_rent
FROM w WHERE pays
