, grid AS (
    SELECT feed, unnest(generate_series(CAST(incident_day - 1 AS TIMESTAMP),
                                        CAST(incident_day AS TIMESTAMP) + INTERVAL '23 hours 55 minutes',
                                        INTERVAL '5 minutes')) AS bucket
    FROM last_day
),
tgt AS (
    SELECT feed, bucket, CAST(sum(requests) AS BIGINT) AS requests,
           CAST(sum(CASE WHEN status >= 400 THEN requests ELSE 0 END) AS BIGINT) AS error_requests
    FROM cal WHERE period = 0 GROUP BY ALL
),
hist AS (
    SELECT feed, bucket + period * INTERVAL '1 day' AS bucket, sum(requests) AS h
    FROM cal WHERE period > 0 GROUP BY ALL
),
weeks AS (SELECT feed, count(DISTINCT period) AS weeks FROM cal WHERE period > 0 GROUP BY feed)
SELECT g.feed, g.bucket, coalesce(t.requests, 0) AS requests, coalesce(t.error_requests, 0) AS error_requests,
       CASE WHEN coalesce(w.weeks, 0) > 0 THEN coalesce(h.h, 0) / CAST(w.weeks AS DOUBLE) ELSE 0.0 END AS baseline_requests
FROM grid g
LEFT JOIN tgt t USING (feed, bucket)
LEFT JOIN hist h USING (feed, bucket)
LEFT JOIN weeks w USING (feed)
