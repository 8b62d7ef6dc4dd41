, m AS (SELECT *, max(total_history) OVER (PARTITION BY feed, instance) AS total_max FROM prof)
SELECT feed, instance, request_type, total_history, total_max, total_history >= total_max * 0.1 AS total_in_stat
FROM m
