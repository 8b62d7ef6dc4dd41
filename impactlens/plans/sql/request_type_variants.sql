, sp AS (
    SELECT feed, request_type, count(*) AS rows, CAST(sum(requests) AS BIGINT) AS requests,
           count(DISTINCT instance) AS instances, lower(trim(request_type)) AS folded_type
    FROM clean GROUP BY feed, request_type
),
multi AS (SELECT *, count(*) OVER (PARTITION BY feed, folded_type) AS spellings FROM sp)
SELECT feed, folded_type, request_type, rows, requests, instances FROM multi WHERE spellings > 1
