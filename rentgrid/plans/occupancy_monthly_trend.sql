-- uses: live_properties, live_units, live_leases, live_lease_units, live_unit_square_footage_items
WITH m AS (SELECT (DATE '{YEAR}-01-01' + INTERVAL (i) MONTH + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end FROM range(12) r(i)),
u AS (SELECT u.id AS unit_id, u.property_id, u.total_square_footage AS base, m.month_end
      FROM live_units u JOIN live_properties p ON p.id = u.property_id, m),
h AS (SELECT i.unit_id, m.month_end, i.as_of_date, i.value FROM live_unit_square_footage_items i, m
      WHERE i.square_footage_type = 'Total' AND i.as_of_date <= m.month_end),
hl AS (SELECT unit_id, month_end, max(as_of_date) AS d FROM h GROUP BY ALL),
hv AS (SELECT h.unit_id, h.month_end, max(h.value) AS v FROM h JOIN hl USING (unit_id, month_end) WHERE h.as_of_date = hl.d GROUP BY ALL),
occ AS (SELECT DISTINCT lu.unit_id, m.month_end FROM live_lease_units lu JOIN live_leases l ON l.id = lu.lease_id, m
        WHERE l.status IS NOT NULL AND l.status <> 'canceled' AND coalesce(lu.move_in, l.start) <= m.month_end
          AND ((coalesce(l.month_to_month, false) AND (l.lease_termination IS NULL OR l.lease_termination > m.month_end))
               OR l."end" IS NULL OR l."end" > m.month_end)),
x AS (SELECT u.property_id, u.month_end, u.unit_id, coalesce(hv.v, u.base) AS area, occ.unit_id IS NOT NULL AS occupied
      FROM u LEFT JOIN hv ON hv.unit_id = u.unit_id AND hv.month_end = u.month_end
      LEFT JOIN occ ON occ.unit_id = u.unit_id AND occ.month_end = u.month_end)
SELECT property_id, month_end, count(*) AS units, count(*) FILTER (WHERE occupied) AS occupied_units,
  sum(area) AS total_area, sum(CASE WHEN occupied THEN area ELSE 0.0 END) AS occupied_area,
  CASE WHEN sum(area) = 0 THEN NULL ELSE sum(CASE WHEN occupied THEN area ELSE 0.0 END) * 100.0 / sum(area) END AS occupancy_pct
FROM x GROUP BY property_id, month_end
