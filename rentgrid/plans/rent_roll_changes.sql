WITH b AS ({BEFORE_ROLL}), a AS ({AFTER_ROLL}),
x AS (SELECT * FROM b WHERE lease_id IS NOT NULL), y AS (SELECT * FROM a WHERE lease_id IS NOT NULL),
j AS (
  SELECT coalesce(x.property_id, y.property_id) AS property_id, coalesce(x.unit_id, y.unit_id) AS unit_id,
         coalesce(x.lease_id, y.lease_id) AS lease_id, x.lease_id IS NULL AS came, y.lease_id IS NULL AS went,
         x.allocated_area AS area_before, y.allocated_area AS area_after, x.annual_rent AS rent_before, y.annual_rent AS rent_after,
         round(coalesce(y.annual_rent, 0) - coalesce(x.annual_rent, 0), 2) AS rent_change
  FROM x FULL JOIN y ON x.unit_id = y.unit_id AND x.lease_id = y.lease_id)
SELECT property_id, unit_id, lease_id,
       CASE WHEN came THEN 'moved_in' WHEN went THEN 'moved_out' WHEN rent_change > 0 THEN 'increase'
            WHEN rent_change < 0 THEN 'decrease' ELSE 'unchanged' END AS change,
       area_before, area_after, rent_before, rent_after, rent_change
FROM j
