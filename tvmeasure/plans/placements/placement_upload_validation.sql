-- Per uploaded file, its records and its faults by kind.
-- uses: placement_records
SELECT upload_id, count(line_no) AS records,
       count(*) FILTER (fault = 'bad_shape') AS bad_shape,
       count(*) FILTER (fault = 'bad_id') AS bad_id,
       count(*) FILTER (fault = 'bad_time') AS bad_time,
       count(*) FILTER (fault = 'too_long') AS too_long,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
       count(fault) = 0 AS accepted
FROM (SELECT DISTINCT upload_id FROM placement_upload) LEFT JOIN placement_records USING (upload_id)
GROUP BY upload_id
