, judged AS (
    SELECT feed, incident_id AS week, far_total AS total, t_time >= 1 AND far_time AS total_time, t_ok >= 1 AND far_ok AS success_time, far_size AS avg_size,
           t_error = 1 OR (t_error >= 0.01 AND t_error >= 2 * (c_error + 2 * error_sd) AND c_total > 0) AS error_rate
    FROM far QUALIFY c_total >= 0.1 * max(c_total) OVER (PARTITION BY incident_id, feed, instance)
)
SELECT p.feed, p.period AS week, count(j.week) AS judged, count(*) FILTER (WHERE total OR total_time OR success_time OR error_rate OR avg_size) AS flagged,
       count(*) FILTER (WHERE total) AS total, count(*) FILTER (WHERE total_time) AS total_time, count(*) FILTER (WHERE success_time) AS success_time,
       count(*) FILTER (WHERE error_rate) AS error_rate, count(*) FILTER (WHERE avg_size) AS avg_size
FROM past p LEFT JOIN judged j ON j.feed = p.feed AND j.week = p.period GROUP BY ALL
