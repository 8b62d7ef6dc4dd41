, sp AS (
    SELECT instance, count(*) AS rows, CAST(sum(requests) AS BIGINT) AS requests, lower(trim(instance)) AS folded_name
    FROM clean GROUP BY instance
),
multi AS (SELECT *, count(*) OVER (PARTITION BY folded_name) AS spellings FROM sp),
dir AS (SELECT DISTINCT instance_name FROM customer_directory)
SELECT folded_name, instance, rows, requests, dir.instance_name IS NOT NULL AS listed
FROM multi LEFT JOIN dir ON multi.instance = dir.instance_name
WHERE spellings > 1
