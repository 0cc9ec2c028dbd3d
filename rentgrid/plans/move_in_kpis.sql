-- uses: move_ins
SELECT count(DISTINCT lease_name) AS lease_names, count(*) FILTER (WHERE year(move_in) = year(DATE '{F}')) AS rows_in_year,
  count(*) AS rows FROM move_ins
