-- uses: summarized_rent_roll
WITH r AS (SELECT *, (lease_end - DATE '{D}') / 365.25 AS years FROM summarized_rent_roll
           WHERE lease_id IS NOT NULL AND lease_end > DATE '{D}')
SELECT property_id, count(*) AS rows,
  CASE WHEN coalesce(sum(annual_rent) FILTER (WHERE annual_rent > 0), 0) = 0 THEN NULL
       ELSE sum(annual_rent * years) FILTER (WHERE annual_rent > 0) / sum(annual_rent) FILTER (WHERE annual_rent > 0) END AS by_rent,
  CASE WHEN coalesce(sum(allocated_area) FILTER (WHERE allocated_area > 0), 0) = 0 THEN NULL
       ELSE sum(allocated_area * years) FILTER (WHERE allocated_area > 0) / sum(allocated_area) FILTER (WHERE allocated_area > 0) END AS by_area
FROM r GROUP BY property_id
