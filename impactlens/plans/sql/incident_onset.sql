, seen AS (
    SELECT feed, instance, period, CAST(date_diff('minute', CAST(incident_day - period - 1 AS TIMESTAMP), bucket) / 5 AS INTEGER) AS slot,
           CAST(sum(requests) AS DOUBLE) AS n, CAST(coalesce(sum(requests) FILTER (WHERE status >= 400), 0) AS DOUBLE) AS e, sum(total_time) AS t
    FROM cal GROUP BY ALL
),
usual AS (
    SELECT feed, instance, count(DISTINCT period) AS w,
           CASE WHEN sum(n) = 0 THEN 0 ELSE sum(e) / sum(n) END AS rate, CASE WHEN sum(n) = 0 THEN 0 ELSE sum(t) / sum(n) END AS lat
    FROM seen WHERE period > 0 GROUP BY ALL
),
judged AS (SELECT * FROM usual QUALIFY w = max(w) OVER (PARTITION BY feed)),
per_slot AS (SELECT feed, instance, slot, sum(n) AS before FROM seen WHERE period > 0 GROUP BY ALL),
span AS (
    SELECT feed, instance, period FROM judged JOIN (SELECT DISTINCT feed, instance, period FROM seen WHERE period > 0) USING (feed, instance)
    UNION SELECT feed, instance, 0 FROM judged
),
grid AS (
    SELECT s.feed, s.instance, s.period, r.slot, coalesce(n, 0) AS n, coalesce(e, 0) AS e, coalesce(t, 0) AS t, coalesce(before, 0) / w AS u, rate, lat
    FROM span s CROSS JOIN (SELECT CAST(range AS INTEGER) AS slot FROM range(576)) r
    JOIN judged j ON j.feed = s.feed AND j.instance = s.instance
    LEFT JOIN seen x ON x.feed = s.feed AND x.instance = s.instance AND x.period = s.period AND x.slot = r.slot
    LEFT JOIN per_slot p ON p.feed = s.feed AND p.instance = s.instance AND p.slot = r.slot
),
gain AS (
    SELECT feed, instance, period, slot, unnest(['errors', 'latency', 'surge', 'drop']) AS metric,
           CAST(round(unnest([e - 2 * n * rate, t - 2 * n * lat, n - 2 * u, u / 2 - n]), 6) AS DECIMAL(28, 6)) AS g
    FROM grid
),
total AS (SELECT *, sum(g) OVER (PARTITION BY feed, instance, period, metric ORDER BY slot) AS upto FROM gain),
-- The best run up to a slot begins after the lowest total before it, at the latest such slot.
low AS (SELECT *, min({'s': upto - g, 'at': -slot}) OVER (PARTITION BY feed, instance, period, metric ORDER BY slot) AS lo FROM total),
best AS (
    SELECT feed, instance, period, metric, upto - lo.s AS peak, -lo.at AS a, slot + 1 AS b FROM low
    QUALIFY row_number() OVER (PARTITION BY feed, instance, period, metric ORDER BY upto - lo.s DESC, slot + lo.at, slot) = 1
),
judge AS (
    SELECT feed, instance, metric, avg(greatest(CAST(peak AS DOUBLE), 0)) + 2 * coalesce(stddev_samp(greatest(CAST(peak AS DOUBLE), 0)), 0) AS gain_limit
    FROM best WHERE period > 0 GROUP BY ALL
)
SELECT feed, instance, metric,
       CAST(incident_day - 1 AS TIMESTAMP) + to_minutes(CAST(5 * a AS INTEGER)) AS started_at,
       CAST(incident_day - 1 AS TIMESTAMP) + to_minutes(CAST(5 * b AS INTEGER)) AS ended_at,
       CAST(peak AS DOUBLE) AS gain, gain_limit
FROM best JOIN judge USING (feed, instance, metric) JOIN last_day USING (feed)
WHERE period = 0 AND peak > 2 * gain_limit
