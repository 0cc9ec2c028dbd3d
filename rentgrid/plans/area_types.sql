-- uses: live_units, live_unit_square_footage_items
SELECT DISTINCT u.unit_class, i.square_footage_type
FROM live_units u LEFT JOIN live_unit_square_footage_items i ON i.unit_id = u.id
