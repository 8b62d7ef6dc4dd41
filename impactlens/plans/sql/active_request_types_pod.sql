, psb AS (
    SELECT dc, instance, request_type, bucket, status
    FROM cal WHERE period > 0 AND feed = 'pfe' GROUP BY ALL
),
activity AS (SELECT dc, instance, request_type, count(*) AS activity FROM psb GROUP BY ALL),
shares AS (
    SELECT *, activity / CAST(max(activity) OVER (PARTITION BY dc, instance) AS DOUBLE) AS share,
           max(activity) OVER () AS feed_max
    FROM activity
)
SELECT dc, instance, request_type, activity, share,
       share >= 0.3 AND activity >= feed_max * 0.1 AS active
FROM shares
