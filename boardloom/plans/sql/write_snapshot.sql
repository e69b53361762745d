-- standalone
SELECT * FROM snapshots WHERE snapshot_date NOT IN (SELECT snapshot_date FROM envelopes)
UNION ALL
SELECT snapshot_date, fetched_at, ats, company_name, company_token, segment,
       json_extract_string(job, '$.id'), company_token || ':' || json_extract_string(job, '$.id'), md5(job)
FROM (SELECT *, unnest(jobs) AS job FROM envelopes)
