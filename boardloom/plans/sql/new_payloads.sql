-- standalone
WITH obs AS (
    SELECT snapshot_date, company_token || ':' || json_extract_string(job, '$.id') AS posting_key,
           md5(job) AS payload_hash, job AS payload
    FROM (SELECT *, unnest(jobs) AS job FROM envelopes))
SELECT posting_key, payload_hash, min(snapshot_date) AS first_seen_date, any_value(payload) AS payload
FROM obs o WHERE posting_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM payloads p WHERE p.posting_key = o.posting_key AND p.payload_hash = o.payload_hash)
GROUP BY 1, 2
UNION ALL
SELECT NULL, payload_hash, snapshot_date, any_value(payload) FROM obs WHERE posting_key IS NULL GROUP BY 2, 3
