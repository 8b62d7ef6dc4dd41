, band AS (
    SELECT *,
           CASE WHEN error_rate_history <= 0 THEN 0.0
                WHEN error_rate_history - 2 * error_rate_sd > 0.000001 AND is_full THEN error_rate_history - 2 * error_rate_sd
                ELSE 0.000001 END AS lo,
           least(error_rate_history + 2 * error_rate_sd, 0.999999) AS hi
    FROM prof
)
SELECT feed, instance, request_type, error_rate_history, error_rate_target,
       lo AS error_rate_min, hi AS error_rate_max,
       CASE WHEN error_rate_history > 0 THEN
                CASE WHEN error_rate_target > hi THEN (error_rate_target - hi) / hi * 100
                     WHEN error_rate_target < lo THEN (error_rate_target - lo) / lo * 100
                     ELSE 0.0 END
            WHEN h_req > 0 AND error_rate_target > 0 THEN 100.0
            ELSE 0.0 END AS error_rate_delta_pct
FROM band
