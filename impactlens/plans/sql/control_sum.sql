SELECT feed, count(*) AS keys, max(abs(total_history - requests_mean)) AS max_abs_diff,
       max(abs(total_history - requests_mean)) < 0.000001 AS passed
FROM prof GROUP BY feed
