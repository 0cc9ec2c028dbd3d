-- uses: summarized_rent_roll, live_units
WITH f AS (SELECT name, status, row_number() OVER (PARTITION BY name ORDER BY unit_location_id, status NULLS FIRST) AS rn
           FROM live_units)
SELECT * FROM summarized_rent_roll WHERE unit_name IN (SELECT name FROM f WHERE rn = 1 AND status = 'active')
