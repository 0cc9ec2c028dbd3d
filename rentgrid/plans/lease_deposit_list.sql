-- uses: live_lease_deposits, live_units, live_properties
SELECT d.id AS deposit_id, d.lease_id, d.unit_id, u.name AS unit_name, d.type AS deposit_type,
  CASE WHEN d.refundable THEN 'YES' ELSE 'NO' END AS refundable, d.invoice_number, (SELECT sum(r.amount) FROM (SELECT DISTINCT * FROM lease_deposit_refunds WHERE deleted_at IS NULL) r WHERE r.lease_deposit_id = d.id) AS refunded_amount
FROM live_lease_deposits d JOIN live_units u ON u.id = d.unit_id JOIN live_properties p ON p.id = u.property_id
