-- uses: live_properties, live_units
WITH t AS (SELECT property_id, coalesce(sum(total_square_footage), 0) AS total FROM live_units GROUP BY property_id)
SELECT TRY_CAST(p.company_relation_id AS INTEGER) AS company_id, p.name AS property_name, max(t.total) AS area
FROM live_properties p JOIN t ON t.property_id = p.id WHERE p.status = 'Active'
GROUP BY TRY_CAST(p.company_relation_id AS INTEGER), p.name
