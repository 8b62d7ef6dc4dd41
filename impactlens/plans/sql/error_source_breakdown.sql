, weeks AS (SELECT feed, count(DISTINCT period) FILTER (WHERE period > 0) AS w FROM cal GROUP BY feed),
grp AS (
    SELECT feed, dc, instance, request_type,
           CAST(coalesce(sum(requests) FILTER (WHERE period = 0), 0) AS BIGINT) AS errors_target,
           coalesce(sum(requests) FILTER (WHERE period > 0), 0) AS h
    FROM cal WHERE status >= 400
    GROUP BY GROUPING SETS ((feed), (feed, dc), (feed, instance), (feed, request_type), (feed, dc, instance),
                            (feed, dc, request_type), (feed, instance, request_type), (feed, dc, instance, request_type))
),
ex AS (
    SELECT g.*, CASE WHEN w = 0 THEN 0.0 ELSE CAST(h AS DOUBLE) / w END AS errors_history, errors_target - errors_history AS excess
    FROM grp g JOIN weeks USING (feed)
),
whole AS (SELECT feed, excess AS e FROM ex WHERE dc IS NULL AND instance IS NULL AND request_type IS NULL)
SELECT feed, dc, instance, request_type, errors_target, errors_history, excess, CASE WHEN e > 0 THEN excess / e END AS share
FROM ex JOIN whole USING (feed)
