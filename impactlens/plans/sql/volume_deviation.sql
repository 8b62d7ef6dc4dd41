, band AS (
    SELECT *,
           CASE WHEN total_history > 0 AND total_history - 2 * requests_sd > 0 AND is_full
                THEN total_history - 2 * requests_sd ELSE 0.0 END AS total_min,
           total_history + 2 * requests_sd AS total_max
    FROM prof
)
SELECT feed, instance, request_type, total_history, total_target, total_min, total_max,
       CASE WHEN total_history <= 0 THEN 0.0
            WHEN total_target > total_max THEN (total_target - total_max) / total_max * 100
            WHEN total_target < total_min THEN (total_target - total_min) / total_min * 100
            ELSE 0.0 END AS total_delta_pct
FROM band
