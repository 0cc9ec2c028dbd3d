-- uses: live_lease_deposits, live_leases
SELECT d.id AS deposit_id, d.lease_id, d.type AS deposit_type, d.letter_of_credit_bank AS bank,
  d.letter_of_credit_amount AS amount, d.letter_of_credit_expiration_date AS expiration_date,
  (d.letter_of_credit_attachment IS NOT NULL AND trim(d.letter_of_credit_attachment) <> '') AS has_attachment
FROM live_lease_deposits d JOIN live_leases l ON l.id = d.lease_id
WHERE d.letter_of_credit_amount IS NOT NULL AND l.status IS NOT NULL AND l.status <> 'canceled'
