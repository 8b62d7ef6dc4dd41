SELECT feed, instance, request_type,
       count(*) AS target_rows, CAST(sum(requests) AS BIGINT) AS target_requests
FROM cal GROUP BY ALL
HAVING count(*) FILTER (WHERE period > 0) = 0
