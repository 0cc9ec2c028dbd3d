-- uses: move_outs
SELECT count(DISTINCT lease_name) AS lease_names,
  count(*) FILTER (WHERE year(greatest(actual_move_out, intended_move_out)) = year(DATE '{F}')) AS rows_in_year,
  count(*) AS rows FROM move_outs
