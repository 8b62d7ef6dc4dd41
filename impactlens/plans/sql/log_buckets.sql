SELECT feed, dc, instance, request_type, status, bucket,
       CAST(sum(requests) AS BIGINT) AS requests, sum(total_time) AS total_time,
       sum(total_size) AS total_size, count(*) AS rows
FROM clean GROUP BY ALL
