, ends AS (SELECT feed, max(ts) AS last_ts FROM clean GROUP BY feed),
span AS (
    SELECT DISTINCT i.incident_id, i.started_at, i.ended_at, e.feed, e.last_ts
    FROM incidents i JOIN ends e ON list_contains(i.feeds, e.feed)
),
hit AS (
    SELECT s.incident_id, c.instance, c.requests, c.status,
           c.ts >= s.started_at AND c.ts <= s.last_ts AND (s.ended_at IS NULL OR c.ts < s.ended_at) AS now,
           EXISTS (SELECT 1 FROM range(1, 9) r(k)
                   WHERE c.ts + to_days(CAST(7 * k AS INTEGER)) >= s.started_at AND c.ts + to_days(CAST(7 * k AS INTEGER)) <= s.last_ts
                     AND (s.ended_at IS NULL OR c.ts + to_days(CAST(7 * k AS INTEGER)) < s.ended_at)) AS before
    FROM clean c JOIN span s USING (feed)
),
per AS (
    SELECT incident_id, instance,
           CAST(sum(requests) FILTER (WHERE now) AS BIGINT) AS requests,
           CAST(coalesce(sum(requests) FILTER (WHERE now AND status >= 400), 0) AS BIGINT) AS failed_requests,
           count(*) FILTER (WHERE before) AS known,
           coalesce(sum(requests) FILTER (WHERE before), 0) AS usual,
           coalesce(sum(requests) FILTER (WHERE before AND status >= 400), 0) AS usual_failed
    FROM hit GROUP BY ALL HAVING count(*) FILTER (WHERE now) > 0
)
SELECT incident_id, instance, account_id, account_name, plan, requests, failed_requests,
       CASE WHEN requests = 0 THEN 0.0 ELSE failed_requests / CAST(requests AS DOUBLE) * 100 END AS failed_pct,
       CASE WHEN known = 0 THEN NULL WHEN usual = 0 THEN 0.0 ELSE CAST(usual_failed AS DOUBLE) / usual * 100 END AS usual_failed_pct
FROM per LEFT JOIN customer_directory d ON d.instance_name = per.instance
