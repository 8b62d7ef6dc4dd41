-- Per judged key of both feeds: the five percentage deviations.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
)
SELECT feed, instance, request_type, total_delta_pct, total_time_delta_pct, success_time_delta_pct,
       error_rate_delta_pct, avg_size_delta_pct
FROM d
