, activity AS (
    SELECT feed, instance, request_type, count(*) AS activity FROM sb WHERE period > 0 GROUP BY ALL
)
SELECT k.feed, count(*) AS keys, max(a.activity) AS max_activity, CAST(max(k.depth) AS INTEGER) AS max_depth
FROM kp k JOIN activity a USING (feed, instance, request_type)
GROUP BY k.feed
