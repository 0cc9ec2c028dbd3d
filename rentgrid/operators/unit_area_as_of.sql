-- uses: live_units, live_unit_square_footage_items
WITH h AS (
  SELECT unit_id, as_of_date, value FROM live_unit_square_footage_items
  WHERE square_footage_type = 'Total' AND as_of_date <= DATE '{D}'),
latest AS (SELECT unit_id, max(as_of_date) AS d FROM h GROUP BY unit_id),
v AS (SELECT h.unit_id, max(h.value) AS val FROM h JOIN latest ON latest.unit_id = h.unit_id AND h.as_of_date = latest.d
      GROUP BY h.unit_id)
SELECT u.id AS unit_id, u.property_id, coalesce(v.val, u.total_square_footage) AS area,
       v.val IS NOT NULL AS from_history
FROM live_units u LEFT JOIN v ON v.unit_id = u.id
