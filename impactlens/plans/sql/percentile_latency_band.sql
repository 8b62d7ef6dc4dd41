, per AS (
    SELECT feed, instance, request_type, period, quantile_cont(latency, 0.75) AS p
    FROM lat WHERE period > 0 GROUP BY ALL
),
sd AS (SELECT feed, instance, request_type, coalesce(stddev_samp(p), 0.0) AS sd FROM per GROUP BY ALL),
c AS (
    SELECT feed, instance, request_type, coalesce(quantile_cont(latency, 0.75) FILTER (WHERE period > 0), 0.0) AS c
    FROM lat GROUP BY ALL
)
SELECT feed, instance, request_type, c AS time_history,
       CASE WHEN NOT is_full OR c = 0 THEN 0.0 ELSE greatest(c - 2 * sd, 0.000001) END AS time_min,
       c + 2 * sd AS time_max, is_full AS "full"
FROM prof JOIN c USING (feed, instance, request_type) JOIN sd USING (feed, instance, request_type)
