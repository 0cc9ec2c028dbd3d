-- uses: summarized_rent_roll
SELECT property_id, any_value(property_name) AS property_name,
  count(DISTINCT tenant) AS tenants, count(DISTINCT unit_name) AS unit_names,
  count(*) FILTER (WHERE occupancy = 'VACANT') AS vacant_rows,
  coalesce(sum(monthly_rent), 0) AS monthly_rent, coalesce(sum(monthly_other), 0) AS monthly_other,
  coalesce(sum(annual_rent), 0) AS annual_rent, coalesce(sum(annual_other), 0) AS annual_other,
  CASE WHEN coalesce(sum(area) FILTER (WHERE annual_rent_per_area IS NOT NULL AND area IS NOT NULL), 0) = 0 THEN NULL
       ELSE sum(annual_rent_per_area * area) FILTER (WHERE annual_rent_per_area IS NOT NULL AND area IS NOT NULL)
          / sum(area) FILTER (WHERE annual_rent_per_area IS NOT NULL AND area IS NOT NULL) END AS weighted_rent_rate,
  sum(allocated_area) AS allocated_area, sum(allocated_share_pct) AS allocated_share_pct
FROM summarized_rent_roll GROUP BY property_id
