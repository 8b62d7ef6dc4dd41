, per AS (
    SELECT feed, instance, request_type, period,
           quantile_cont(latency, 0.75) AS p, quantile_cont(success_latency, 0.75) AS sp
    FROM lat WHERE period > 0 GROUP BY ALL
)
SELECT feed, instance, request_type,
       coalesce(stddev_samp(p), 0.0) AS time_sd, coalesce(stddev_samp(sp), 0.0) AS success_time_sd
FROM per GROUP BY ALL
