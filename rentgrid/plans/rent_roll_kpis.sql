-- uses: rent_roll_unit_summary
SELECT company_id, sum(units)::BIGINT AS units, sum(area) AS total_area, sum(occupied_area) AS occupied_area,
  sum(area) - sum(occupied_area) AS vacant_area,
  CASE WHEN sum(area) = 0 THEN NULL ELSE sum(occupied_area) / sum(area) END AS occupancy_ratio,
  sum(monthly_rent) AS monthly_rent, sum(monthly_other) AS monthly_other, sum(raw_monthly) AS raw_monthly,
  sum(raw_quarterly) AS raw_quarterly, sum(raw_annual) AS raw_annual
FROM rent_roll_unit_summary GROUP BY company_id
