, band AS (
    SELECT *,
           CASE WHEN avg_size_history > 0 AND avg_size_history - 2 * avg_size_sd > 0 AND is_full
                THEN avg_size_history - 2 * avg_size_sd ELSE 0.0 END AS lo,
           avg_size_history + 2 * avg_size_sd AS hi
    FROM prof
)
SELECT feed, instance, request_type, avg_size_history, avg_size_target, lo AS avg_size_min, hi AS avg_size_max,
       CASE WHEN avg_size_history <= 0 THEN 0.0
            WHEN avg_size_target > hi THEN (avg_size_target - hi) / hi * 100
            WHEN avg_size_target < lo THEN (avg_size_target - lo) / lo * 100
            ELSE 0.0 END AS avg_size_delta_pct
FROM band
