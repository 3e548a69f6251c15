-- uses: typed_rows
SELECT * EXCLUDE (update_id, delivered_at, raw) FROM typed_rows WHERE update_id IS NULL
