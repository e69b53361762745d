-- standalone
WITH days AS (SELECT DISTINCT snapshot_date FROM envelopes),
     landed AS (SELECT e.snapshot_date, count(DISTINCT e.company_token) AS n, sum(e.posting_count) AS postings
                FROM envelopes e WHERE e.company_token IN (SELECT company_token FROM boards) GROUP BY 1)
SELECT d.snapshot_date, (SELECT count(*) FROM boards) AS boards, coalesce(l.n, 0) AS boards_landed,
       (SELECT count(*) FROM boards) - coalesce(l.n, 0) AS boards_skipped,
       coalesce(l.postings, 0)::BIGINT AS postings,
       ((SELECT count(*) FROM boards) - coalesce(l.n, 0)) * 2 > (SELECT count(*) FROM boards) AS majority_failed
FROM days d LEFT JOIN landed l USING (snapshot_date)
