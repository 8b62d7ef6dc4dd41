, pw AS (
    SELECT feed, dc, instance, request_type, period, CAST(sum(requests) AS BIGINT) AS requests
    FROM cal GROUP BY ALL
),
pk AS (
    SELECT feed, dc, instance, request_type,
           count(*) FILTER (WHERE period > 0) AS depth,
           coalesce(sum(requests) FILTER (WHERE period > 0), 0) AS h_req,
           coalesce(sum(requests) FILTER (WHERE period = 0), 0) AS t_req,
           coalesce(stddev_samp(requests) FILTER (WHERE period > 0), 0.0) AS sd
    FROM pw GROUP BY ALL HAVING count(*) FILTER (WHERE period > 0) > 0
),
band AS (
    SELECT feed, dc, instance, request_type,
           h_req / CAST(depth AS DOUBLE) AS c, CAST(t_req AS DOUBLE) AS t, sd,
           depth = max(depth) OVER (PARTITION BY feed) AS is_full
    FROM pk
),
mm AS (
    SELECT *, CASE WHEN c > 0 AND c - 2 * sd > 0 AND is_full THEN c - 2 * sd ELSE 0.0 END AS lo, c + 2 * sd AS hi
    FROM band
)
SELECT feed, dc, instance, request_type, c AS total_history, t AS total_target, lo AS total_min, hi AS total_max,
       CASE WHEN c <= 0 THEN 0.0 WHEN t > hi THEN (t - hi) / hi * 100 WHEN t < lo THEN (t - lo) / lo * 100
            ELSE 0.0 END AS total_delta_pct
FROM mm
