-- standalone
SELECT snapshot_date, company_token,
       CASE WHEN NOT coalesce(json_valid(job) AND json_type(job) = 'OBJECT', false) THEN 'unparsable'
            ELSE 'missing_id' END AS reason,
       job AS payload
FROM (SELECT *, unnest(jobs) AS job FROM envelopes)
WHERE NOT coalesce(json_valid(job) AND json_type(job) = 'OBJECT', false)
   OR json_extract(job, '$.id') IS NULL OR json_type(json_extract(job, '$.id')) = 'NULL'
