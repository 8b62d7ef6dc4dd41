SELECT feed, CASE WHEN period = 0 THEN 'target' ELSE 'history' END AS role,
       CASE WHEN status >= 400 THEN 'error' ELSE 'normal' END AS class,
       count(*) AS rows, CAST(sum(requests) AS BIGINT) AS requests,
       sum(total_time) AS total_time, sum(total_size) AS total_size
FROM cal GROUP BY ALL
