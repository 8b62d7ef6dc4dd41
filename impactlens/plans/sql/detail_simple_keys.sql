, act AS (SELECT feed, instance, request_type, count(*) AS activity FROM sb WHERE period > 0 GROUP BY ALL),
judged AS (
    SELECT kp.* FROM kp JOIN act USING (feed, instance, request_type) WHERE kp.feed = 'simple'
)
