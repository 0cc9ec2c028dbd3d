-- uses: live_leases, live_lease_units, live_units, live_property_charge_controls, live_lease_recurring_charges, live_lease_recurring_charge_amounts, live_lease_deposits, live_rent_percentages, active_lease_units, future_rent_steps
WITH e AS (
  SELECT id AS lease_id, 'lease_end' AS event, id AS source_id, "end" AS event_date FROM live_leases
  UNION SELECT id, 'move_out', id, intended_move_out FROM live_leases
  UNION SELECT lease_id, 'charge_end', id, terminate_date FROM live_lease_recurring_charges
  UNION SELECT lease_id, 'rent_step', charge_id, effective_date FROM future_rent_steps
  UNION SELECT c.lease_id, 'index_adjustment', k.id, k.next_adjustment_date
        FROM lease_recurring_charge_cpi_controls k JOIN live_lease_recurring_charges c ON c.id = k.lease_recurring_charge_id
        WHERE k.deleted_at IS NULL
  UNION SELECT lease_id, 'letter_of_credit', id, letter_of_credit_expiration_date FROM live_lease_deposits
  UNION SELECT lease_id, 'sales_rule_end', id, overage_end_date FROM live_rent_percentages)
SELECT lease_id, event, source_id, event_date, (event_date - DATE '{D}')::INTEGER AS days_left FROM e
WHERE event_date > DATE '{D}' AND event_date <= DATE '{UNTIL}' AND lease_id IN (SELECT lease_id FROM active_lease_units)
