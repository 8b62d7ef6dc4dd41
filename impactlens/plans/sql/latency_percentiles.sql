, pct AS (
    SELECT feed, instance, request_type,
           coalesce(quantile_cont(latency, 0.75) FILTER (WHERE period > 0), 0.0) AS time_history,
           coalesce(quantile_cont(latency, 0.75) FILTER (WHERE period = 0), 0.0) AS time_target,
           coalesce(quantile_cont(success_latency, 0.75) FILTER (WHERE period > 0), 0.0) AS success_time_history,
           coalesce(quantile_cont(success_latency, 0.75) FILTER (WHERE period = 0), 0.0) AS success_time_target
    FROM lat GROUP BY ALL
)
SELECT p.* FROM pct p JOIN kp USING (feed, instance, request_type)
