SELECT id, name, property_id, status, start, "end", deleted_at FROM leases
WHERE deleted_at IS NULL OR deleted_at >= TIMESTAMPTZ '{D} 00:00:00+00'
