-- standalone
SELECT snapshot_date, fetched_at, ats, company_name, company_token, segment,
       json_extract_string(job, '$.id') AS posting_id,
       company_token || ':' || json_extract_string(job, '$.id') AS posting_key,
       md5(job) AS payload_hash, job AS payload
FROM (SELECT *, unnest(jobs) AS job FROM envelopes)
