-- uses: live_units, live_leases, live_lease_units, live_lease_recurring_charges, live_lease_recurring_charge_amounts
WITH spine AS (SELECT (DATE '{FIRST}' - INTERVAL 1 MONTH + INTERVAL (i) MONTH)::DATE AS m FROM range({MONTHS} + 1) r(i)),
pairs AS (SELECT lease_id, unit_id, min(move_in) AS pmi FROM live_lease_units GROUP BY lease_id, unit_id),
c AS (
  SELECT a.id AS amount_id, a.amount, a.frequency, a.effective_date, ch.lease_id, ch.unit_id,
         ch.order_entry_item_id AS item_id, ch.terminate_date, u.property_id, l."end" AS lease_end,
         l.month_to_month, l.lease_termination, coalesce(p.pmi, l.start) AS move_in
  FROM live_lease_recurring_charge_amounts a
  JOIN live_lease_recurring_charges ch ON ch.id = a.recurring_charge_id
  JOIN live_units u ON u.id = ch.unit_id
  JOIN live_leases l ON l.id = ch.lease_id
  JOIN pairs p ON p.lease_id = ch.lease_id AND p.unit_id = ch.unit_id
  WHERE a.effective_date <= DATE '{LAST_DAY}' AND a.frequency IS NOT NULL
    AND (l."end" IS NULL OR a.effective_date <= l."end")),
x AS (
  SELECT c.*, s.m,
    row_number() OVER (PARTITION BY c.lease_id, c.item_id, c.unit_id, s.m
                       ORDER BY c.effective_date DESC, c.amount DESC NULLS LAST, c.amount_id) AS rn
  FROM c JOIN spine s
    ON (CASE WHEN c.frequency = 'One Time' THEN date_trunc('month', c.effective_date)::DATE = s.m
             ELSE date_trunc('month', c.effective_date)::DATE <= s.m END)
  WHERE c.move_in <= s.m
    AND ((coalesce(c.month_to_month, false) AND (c.lease_termination IS NULL OR c.lease_termination > s.m))
         OR c.lease_end IS NULL OR c.lease_end > s.m)
    AND (c.terminate_date IS NULL OR c.terminate_date >= s.m)),
y AS (
  SELECT *, day(last_day(m)) AS n,
    CASE WHEN frequency = 'Annually' THEN amount / 12.0
         WHEN date_trunc('month', lease_end)::DATE = m THEN amount * day(lease_end) / day(last_day(m))
         WHEN date_trunc('month', terminate_date)::DATE = m THEN amount * day(terminate_date) / day(last_day(m))
         WHEN date_trunc('month', effective_date)::DATE = m
           THEN amount * (day(last_day(m)) - day(effective_date) + 1) / day(last_day(m))
         ELSE amount END AS v,
    CASE WHEN frequency = 'Annually' THEN amount / 12.0 ELSE amount END AS full_rate
  FROM x WHERE rn = 1),
z AS (SELECT *, lag(full_rate) OVER (PARTITION BY lease_id, item_id, unit_id ORDER BY m) AS prev FROM y)
SELECT lease_id, item_id, unit_id, property_id, m AS month, effective_date,
  CASE WHEN date_trunc('month', effective_date)::DATE = m AND day(effective_date) > 1 AND prev IS NOT NULL
       THEN v + prev * (day(effective_date) - 1) / n ELSE v END AS amount
FROM z WHERE m >= DATE '{FIRST}'
