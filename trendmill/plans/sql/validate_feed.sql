-- uses: checked_readings
SELECT raw.* EXCLUDE (description, update_id, delivered_at), reasons
FROM checked_readings WHERE reasons <> ''
