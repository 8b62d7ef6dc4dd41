, pct AS (
    SELECT feed, instance, request_type,
           coalesce(quantile_cont(latency, 0.50) FILTER (WHERE period > 0), 0.0) AS p50_history,
           coalesce(quantile_cont(latency, 0.50) FILTER (WHERE period = 0), 0.0) AS p50_target,
           coalesce(quantile_cont(latency, 0.90) FILTER (WHERE period > 0), 0.0) AS p90_history,
           coalesce(quantile_cont(latency, 0.90) FILTER (WHERE period = 0), 0.0) AS p90_target,
           coalesce(quantile_cont(latency, 0.95) FILTER (WHERE period > 0), 0.0) AS p95_history,
           coalesce(quantile_cont(latency, 0.95) FILTER (WHERE period = 0), 0.0) AS p95_target,
           coalesce(quantile_cont(latency, 0.99) FILTER (WHERE period > 0), 0.0) AS p99_history,
           coalesce(quantile_cont(latency, 0.99) FILTER (WHERE period = 0), 0.0) AS p99_target
    FROM lat GROUP BY ALL
)
SELECT p.* FROM pct p JOIN kp USING (feed, instance, request_type)
