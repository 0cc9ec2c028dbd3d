-- uses: live_properties
SELECT DISTINCT TRY_CAST(company_relation_id AS INTEGER) AS company_id, entity_id, property_type, name AS property_name
FROM live_properties WHERE status = 'Active'
