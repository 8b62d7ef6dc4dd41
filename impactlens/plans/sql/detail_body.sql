, pct AS (
    SELECT feed, instance, request_type,
           coalesce(quantile_cont(latency, 0.75) FILTER (WHERE period > 0), 0.0) AS th,
           coalesce(quantile_cont(latency, 0.75) FILTER (WHERE period = 0), 0.0) AS tt,
           coalesce(quantile_cont(success_latency, 0.75) FILTER (WHERE period > 0), 0.0) AS sh,
           coalesce(quantile_cont(success_latency, 0.75) FILTER (WHERE period = 0), 0.0) AS st
    FROM lat GROUP BY ALL
),
wp AS (
    SELECT feed, instance, request_type, period,
           quantile_cont(latency, 0.75) AS p, quantile_cont(success_latency, 0.75) AS sp
    FROM lat WHERE period > 0 GROUP BY ALL
),
wsd AS (
    SELECT feed, instance, request_type, coalesce(stddev_samp(p), 0.0) AS tsd, coalesce(stddev_samp(sp), 0.0) AS ssd
    FROM wp GROUP BY ALL
),
b AS (
    SELECT j.*,
           j.h_req / CAST(j.depth AS DOUBLE) AS total_history,
           CAST(j.t_req AS DOUBLE) AS total_target,
           CASE WHEN j.h_req = 0 THEN 0.0 ELSE j.h_err / CAST(j.h_req AS DOUBLE) END AS error_rate_history,
           CASE WHEN j.t_req = 0 THEN 0.0 ELSE j.t_err / CAST(j.t_req AS DOUBLE) END AS error_rate_target,
           CASE WHEN j.h_req = 0 THEN 0.0 ELSE j.h_size / j.h_req END AS avg_size_history,
           CASE WHEN j.t_req = 0 THEN 0.0 ELSE j.t_size / j.t_req END AS avg_size_target,
           pct.th, pct.tt, pct.sh, pct.st, wsd.tsd, wsd.ssd,
           j.depth = max(j.depth) OVER (PARTITION BY j.feed) AS f
    FROM judged j
    JOIN pct USING (feed, instance, request_type)
    JOIN wsd USING (feed, instance, request_type)
),
bb AS (
    SELECT *,
           CASE WHEN total_history > 0 AND total_history - 2 * requests_sd > 0 AND f
                THEN total_history - 2 * requests_sd ELSE 0.0 END AS total_min,
           total_history + 2 * requests_sd AS total_max,
           CASE WHEN NOT f OR th = 0 THEN 0.0 ELSE greatest(th - 2 * tsd, 0.000001) END AS total_time_min,
           th + 2 * tsd AS total_time_max,
           CASE WHEN NOT f OR sh = 0 THEN 0.0 ELSE greatest(sh - 2 * ssd, 0.000001) END AS success_time_min,
           sh + 2 * ssd AS success_time_max,
           CASE WHEN error_rate_history <= 0 THEN 0.0
                WHEN error_rate_history - 2 * error_rate_sd > 0.000001 AND f THEN error_rate_history - 2 * error_rate_sd
                ELSE 0.000001 END AS error_rate_min,
           least(error_rate_history + 2 * error_rate_sd, 0.999999) AS error_rate_max,
           CASE WHEN avg_size_history > 0 AND avg_size_history - 2 * avg_size_sd > 0 AND f
                THEN avg_size_history - 2 * avg_size_sd ELSE 0.0 END AS avg_size_min,
           avg_size_history + 2 * avg_size_sd AS avg_size_max,
           max(total_history) OVER (PARTITION BY feed, instance) AS entity_total_max
    FROM b
),
dd AS (
    SELECT *,
           CASE WHEN total_history <= 0 THEN 0.0
                WHEN total_target > total_max THEN (total_target - total_max) / total_max * 100
                WHEN total_target < total_min THEN (total_target - total_min) / total_min * 100
                ELSE 0.0 END AS total_delta_pct,
           CASE WHEN th <= 0 THEN 0.0
                WHEN tt > total_time_max THEN (tt - total_time_max) / total_time_max * 100
                WHEN tt < total_time_min THEN (tt - total_time_min) / total_time_min * 100
                ELSE 0.0 END AS total_time_delta_pct,
           CASE WHEN sh <= 0 THEN 0.0
                WHEN st > success_time_max THEN (st - success_time_max) / success_time_max * 100
                WHEN st < success_time_min THEN (st - success_time_min) / success_time_min * 100
                ELSE 0.0 END AS success_time_delta_pct,
           CASE WHEN error_rate_history > 0 THEN
                    CASE WHEN error_rate_target > error_rate_max THEN (error_rate_target - error_rate_max) / error_rate_max * 100
                         WHEN error_rate_target < error_rate_min THEN (error_rate_target - error_rate_min) / error_rate_min * 100
                         ELSE 0.0 END
                WHEN total_history > 0 AND error_rate_target > 0 THEN 100.0
                ELSE 0.0 END AS error_rate_delta_pct,
           CASE WHEN avg_size_history <= 0 THEN 0.0
                WHEN avg_size_target > avg_size_max THEN (avg_size_target - avg_size_max) / avg_size_max * 100
                WHEN avg_size_target < avg_size_min THEN (avg_size_target - avg_size_min) / avg_size_min * 100
                ELSE 0.0 END AS avg_size_delta_pct,
           total_history >= entity_total_max * 0.1 AS total_in_stat
    FROM bb
)
SELECT instance, request_type,
       CAST((total_delta_pct <= -50 OR total_delta_pct >= 100 OR total_time_delta_pct <= -50 OR total_time_delta_pct >= 100
             OR success_time_delta_pct <= -50 OR success_time_delta_pct >= 100
             OR avg_size_delta_pct <= -50 OR avg_size_delta_pct >= 100 OR error_rate_delta_pct > 0) AS INTEGER) AS anomaly,
       CASE WHEN total_in_stat THEN CAST((
             total_delta_pct <= -50 OR total_delta_pct >= 100
             OR (tt >= 1 AND (total_time_delta_pct <= -50 OR total_time_delta_pct >= 100))
             OR (st >= 1 AND (success_time_delta_pct <= -50 OR success_time_delta_pct >= 100))
             OR avg_size_delta_pct <= -50 OR avg_size_delta_pct >= 100
             OR (error_rate_target >= 0.01 AND error_rate_delta_pct >= 100)
             OR error_rate_target = 1) AS INTEGER) END AS anomaly_adj,
       total_history, total_target, total_min, total_max, total_delta_pct,
       th AS total_time_history, tt AS total_time_target, total_time_min, total_time_max, total_time_delta_pct,
       sh AS success_time_history, st AS success_time_target, success_time_min, success_time_max, success_time_delta_pct,
       error_rate_history, error_rate_target, error_rate_min, error_rate_max, error_rate_delta_pct,
       avg_size_history, avg_size_target, avg_size_min, avg_size_max, avg_size_delta_pct,
       entity_total_max, total_in_stat
FROM dd
