-- uses: live_properties
SELECT DISTINCT TRY_CAST(company_relation_id AS INTEGER) AS company_id, entity_id FROM live_properties
