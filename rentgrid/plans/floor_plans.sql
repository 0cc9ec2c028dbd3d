-- uses: live_units
SELECT DISTINCT coalesce(floorplan, ' ') AS floor_plan FROM live_units
