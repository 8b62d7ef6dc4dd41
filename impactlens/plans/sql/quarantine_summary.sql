SELECT feed,
       CASE WHEN ts IS NULL THEN 'ts' WHEN dc IS NULL THEN 'dc' WHEN instance IS NULL THEN 'instance'
            WHEN request_type IS NULL THEN 'request_type' ELSE 'status' END AS failed_column,
       count(*) AS rows, CAST(coalesce(sum(requests), 0) AS BIGINT) AS requests
FROM src
WHERE ts IS NULL OR dc IS NULL OR instance IS NULL OR request_type IS NULL OR status IS NULL
GROUP BY ALL
