-- uses: live_properties
SELECT DISTINCT entity_id, property_type FROM live_properties WHERE status = 'Active'
