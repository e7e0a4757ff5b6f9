-- The good records of all uploads.
-- uses: placement_records
SELECT * EXCLUDE (line_no, uploaded_at, fault) FROM placement_records WHERE fault IS NULL
