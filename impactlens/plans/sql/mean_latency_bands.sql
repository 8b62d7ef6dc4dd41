SELECT feed, instance, request_type,
       CASE WHEN avg_time_history <= 0 THEN 0.0
            WHEN avg_time_history - 2 * avg_time_sd > 0.000001 AND is_full THEN avg_time_history - 2 * avg_time_sd
            ELSE 0.000001 END AS time_min,
       avg_time_history + 2 * avg_time_sd AS time_max,
       CASE WHEN success_time_history <= 0 THEN 0.0
            WHEN success_time_history - 2 * success_time_sd > 0.000001 AND is_full THEN success_time_history - 2 * success_time_sd
            ELSE 0.000001 END AS success_time_min,
       success_time_history + 2 * success_time_sd AS success_time_max
FROM prof
