, iw AS (SELECT feed, instance, period, sum(requests) AS requests FROM cal GROUP BY ALL),
ik AS (
    SELECT feed, instance,
           sum(requests) FILTER (WHERE period > 0) / CAST(count(*) FILTER (WHERE period > 0) AS DOUBLE) AS requests_history,
           CAST(coalesce(sum(requests) FILTER (WHERE period = 0), 0) AS BIGINT) AS requests_target
    FROM iw GROUP BY ALL HAVING count(*) FILTER (WHERE period > 0) > 0
)
SELECT feed, instance, requests_history, requests_target,
       CASE WHEN requests_history = 0 THEN NULL
            ELSE (requests_target - requests_history) / requests_history * 100 END AS change_pct
FROM ik
