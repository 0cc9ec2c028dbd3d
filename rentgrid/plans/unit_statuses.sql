-- uses: live_units
SELECT DISTINCT status FROM live_units
