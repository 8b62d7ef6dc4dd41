, act AS (SELECT feed, instance, request_type, count(*) AS activity FROM sb WHERE period > 0 GROUP BY ALL),
shares AS (
    SELECT *, activity / CAST(max(activity) OVER (PARTITION BY feed, instance) AS DOUBLE) AS share,
           max(activity) OVER (PARTITION BY feed) AS feed_max
    FROM act WHERE feed = 'pfe'
),
judged AS (
    SELECT kp.* FROM kp JOIN shares USING (feed, instance, request_type)
    WHERE share >= 0.3 AND activity >= feed_max * 0.1
)
