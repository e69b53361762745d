-- standalone
SELECT company_token, snapshot_date, listings, postings,
       lag(snapshot_date) OVER w AS previous_date, lag(postings) OVER w AS previous_postings,
       postings - lag(postings) OVER w AS change
FROM (SELECT company_token, snapshot_date, count(*) AS listings, count(DISTINCT posting_key) AS postings
      FROM snapshots GROUP BY 1, 2)
WINDOW w AS (PARTITION BY company_token ORDER BY snapshot_date)
