, recent AS (SELECT *, time_bucket(INTERVAL '1 hour', ts) AS hour FROM cal WHERE off <= 50),
had AS (SELECT DISTINCT feed, instance, incident_day, period FROM recent),
per_hour AS (
    SELECT feed, instance, hour, CAST(sum(requests) AS DOUBLE) AS n, sum(total_time) AS t, CAST(coalesce(sum(requests) FILTER (WHERE status >= 400), 0) AS DOUBLE) AS e
    FROM recent GROUP BY ALL
),
span AS (SELECT DISTINCT unnest(feeds) AS feed, started_at, coalesce(ended_at, TIMESTAMP '9999-01-01') AS ended_at FROM incidents),
source AS (
    SELECT h.*, r.h AS pos, CAST(h.incident_day - h.period - 1 AS TIMESTAMP) + to_hours(CAST(r.h AS INTEGER)) AS hour
    FROM had h CROSS JOIN range(48) r(h)
),
val AS (
    SELECT s.feed, s.instance, s.incident_day, s.pos, coalesce(n, 0) AS n, coalesce(t, 0) AS t, coalesce(e, 0) AS e
    FROM source s LEFT JOIN per_hour p ON p.feed = s.feed AND p.instance = s.instance AND p.hour = s.hour
    WHERE NOT EXISTS (SELECT 1 FROM span x WHERE x.feed = s.feed AND x.ended_at > x.started_at AND x.started_at < s.hour + INTERVAL '1 hour' AND x.ended_at > s.hour)
),
lim AS (
    SELECT feed, instance, pos, CAST(count(*) AS INTEGER) AS weeks, avg(n) AS c, coalesce(stddev_samp(n), 0) AS s,
           sum(e) FILTER (WHERE n > 0) / sum(n) FILTER (WHERE n > 0) + 2 * coalesce(stddev_samp(e / n) FILTER (WHERE n > 0), 0) AS er,
           sum(t) FILTER (WHERE n > 0) / sum(n) FILTER (WHERE n > 0) + 2 * coalesce(stddev_samp(t / n) FILTER (WHERE n > 0), 0) AS la
    FROM val GROUP BY ALL
)
SELECT b.feed, b.instance, CAST(b.incident_day + 6 AS TIMESTAMP) + to_hours(CAST(b.pos AS INTEGER)) AS hour, coalesce(weeks, 0) AS weeks,
       CASE WHEN weeks IS NULL THEN NULL WHEN weeks < max(weeks) OVER (PARTITION BY b.feed, b.pos) THEN 0 ELSE greatest(c - 2 * s, 0) END AS requests_min,
       c + 2 * s AS requests_max, CASE WHEN er IS NOT NULL THEN least(er, 0.999999) END AS error_rate_max, la AS latency_max
FROM (SELECT DISTINCT feed, instance, incident_day, pos FROM source) b LEFT JOIN lim l ON l.feed = b.feed AND l.instance = b.instance AND l.pos = b.pos
