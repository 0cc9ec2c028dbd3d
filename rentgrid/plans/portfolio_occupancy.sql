-- uses: live_properties, live_units, live_lease_deposits, active_lease_units, unit_area_share, current_charge_amounts, occupancy_detail, occupancy_summary
WITH r AS (SELECT s.*, try_cast(p.company_relation_id AS INTEGER) AS company_id, p.entity_id
           FROM occupancy_summary s JOIN live_properties p ON p.id = s.property_id),
l AS (SELECT 'portfolio' AS level, NULL::INTEGER AS company_id, NULL::VARCHAR AS entity_id, property_id, units, area, occupied_area, rent, other FROM r
      UNION ALL SELECT 'company', company_id, NULL, property_id, units, area, occupied_area, rent, other FROM r
      UNION ALL SELECT 'entity', company_id, entity_id, property_id, units, area, occupied_area, rent, other FROM r)
SELECT level, company_id, entity_id, count(DISTINCT property_id) AS properties, sum(units)::BIGINT AS units, coalesce(sum(area), 0) AS area,
       coalesce(sum(occupied_area), 0) AS occupied_area, coalesce(sum(area), 0) - coalesce(sum(occupied_area), 0) AS vacant_area,
       sum(occupied_area) / nullif(sum(area), 0) AS occupancy_ratio, coalesce(sum(rent), 0) AS rent, coalesce(sum(other), 0) AS other
FROM l GROUP BY level, company_id, entity_id
