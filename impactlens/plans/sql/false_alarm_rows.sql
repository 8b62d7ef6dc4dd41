, past AS (SELECT DISTINCT feed, period FROM cal WHERE period > 0),
hit AS (
    SELECT p.period AS incident_id, c.feed, c.instance, c.request_type, CASE WHEN c.period = p.period THEN 0 ELSE c.period END AS back,
           c.bucket, c.status < 400 AS ok, c.requests, c.total_time, c.total_size
    FROM cal c JOIN past p ON p.feed = c.feed WHERE c.period > 0
),
