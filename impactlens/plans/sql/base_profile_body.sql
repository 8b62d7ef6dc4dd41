, b AS (
    SELECT j.*,
           j.h_req / CAST(j.depth AS DOUBLE) AS total_history,
           CAST(j.t_req AS DOUBLE) AS total_target,
           CASE WHEN j.h_req = 0 THEN 0.0 ELSE j.h_err / CAST(j.h_req AS DOUBLE) END AS error_rate_history,
           CASE WHEN j.t_req = 0 THEN 0.0 ELSE j.t_err / CAST(j.t_req AS DOUBLE) END AS error_rate_target,
           CASE WHEN j.h_req = 0 THEN 0.0 ELSE j.h_time / j.h_req END AS avg_time_history,
           CASE WHEN j.t_req = 0 THEN 0.0 ELSE j.t_time / j.t_req END AS avg_time_target,
           CASE WHEN j.h_ok = 0 THEN 0.0 ELSE j.h_ok_time / j.h_ok END AS avg_success_time_history,
           CASE WHEN j.t_ok = 0 THEN 0.0 ELSE j.t_ok_time / j.t_ok END AS avg_success_time_target,
           CASE WHEN j.h_req = 0 THEN 0.0 ELSE j.h_size / j.h_req END AS avg_size_history,
           CASE WHEN j.t_req = 0 THEN 0.0 ELSE j.t_size / j.t_req END AS avg_size_target,
           j.depth = max(j.depth) OVER (PARTITION BY j.feed) AS f
    FROM judged j
)
SELECT feed, instance, request_type, depth, f AS "full",
       total_history, total_target, requests_sd AS total_sd,
       CASE WHEN total_history > 0 AND total_history - 2 * requests_sd > 0 AND f THEN total_history - 2 * requests_sd ELSE 0.0 END AS total_min,
       total_history + 2 * requests_sd AS total_max,
       error_rate_history, error_rate_target, error_rate_sd,
       CASE WHEN error_rate_history <= 0 THEN 0.0
            WHEN error_rate_history - 2 * error_rate_sd > 0.000001 AND f THEN error_rate_history - 2 * error_rate_sd
            ELSE 0.000001 END AS error_rate_min,
       least(error_rate_history + 2 * error_rate_sd, 0.999999) AS error_rate_max,
       avg_time_history, avg_time_target, avg_time_sd,
       CASE WHEN avg_time_history <= 0 THEN 0.0
            WHEN avg_time_history - 2 * avg_time_sd > 0.000001 AND f THEN avg_time_history - 2 * avg_time_sd
            ELSE 0.000001 END AS avg_time_min,
       avg_time_history + 2 * avg_time_sd AS avg_time_max,
       avg_success_time_history, avg_success_time_target, success_time_sd AS avg_success_time_sd,
       CASE WHEN avg_success_time_history <= 0 THEN 0.0
            WHEN avg_success_time_history - 2 * success_time_sd > 0.000001 AND f THEN avg_success_time_history - 2 * success_time_sd
            ELSE 0.000001 END AS avg_success_time_min,
       avg_success_time_history + 2 * success_time_sd AS avg_success_time_max,
       avg_size_history, avg_size_target, avg_size_sd,
       CASE WHEN avg_size_history > 0 AND avg_size_history - 2 * avg_size_sd > 0 AND f THEN avg_size_history - 2 * avg_size_sd ELSE 0.0 END AS avg_size_min,
       avg_size_history + 2 * avg_size_sd AS avg_size_max
FROM b
