-- uses: live_properties, live_units, live_leases, live_lease_units, live_lease_recurring_charges, live_lease_deposits
WITH l AS (
  SELECT id, name, property_id, CASE WHEN status IN ('current', 'canceled', 'terminated', 'future') THEN upper(status[1]) || status[2:] ELSE 'null' END AS label,
         CASE WHEN month_to_month THEN 'True' ELSE 'False' END AS mtm FROM live_leases),
v AS (
  SELECT 'lease_status' AS list, l.label AS value, u.property_id, l.label FROM l JOIN live_lease_units b ON b.lease_id = l.id JOIN live_units u ON u.id = b.unit_id
  UNION SELECT 'month_to_month', l.mtm, u.property_id, l.label FROM l JOIN live_lease_units b ON b.lease_id = l.id JOIN live_units u ON u.id = b.unit_id
  UNION SELECT 'item', c.order_entry_item_id, u.property_id, l.label FROM l JOIN live_lease_recurring_charges c ON c.lease_id = l.id
        JOIN live_units u ON u.id = c.unit_id WHERE c.terminate_date IS NULL OR c.terminate_date >= DATE '{D}'
  UNION SELECT 'lease_name', l.name, u.property_id, l.label FROM l JOIN live_lease_recurring_charges c ON c.lease_id = l.id JOIN live_units u ON u.id = c.unit_id
  UNION SELECT 'deposit_type', d.type, l.property_id, l.label FROM l JOIN live_lease_deposits d ON d.lease_id = l.id
  UNION SELECT 'floor_plan', coalesce(floorplan, ' '), property_id, NULL FROM live_units
  UNION SELECT 'unit_class', unit_class, property_id, NULL FROM live_units)
SELECT DISTINCT v.list, v.value, try_cast(p.company_relation_id AS INTEGER) AS company_id, p.entity_id, p.property_type, p.name AS property_name, v.label AS lease_status
FROM v JOIN live_properties p ON p.id = v.property_id WHERE p.status = 'Active' AND v.value IS NOT NULL
