-- standalone
SELECT snapshot_date, company_token, count(*) AS listings, count(DISTINCT posting_key) AS postings
FROM snapshots GROUP BY 1, 2
