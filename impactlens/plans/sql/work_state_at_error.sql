, span AS (SELECT DISTINCT incident_id, started_at, ended_at, unnest(feeds) AS feed FROM incidents),
failure AS (
    SELECT incident_id, instance, CAST(sum(requests) AS BIGINT) AS failed_requests, min(ts) AS first_failed_at
    FROM clean JOIN span USING (feed)
    WHERE status >= 400 AND requests > 0 AND ts >= started_at AND (ended_at IS NULL OR ts < ended_at)
    GROUP BY ALL
),
state AS (
    SELECT instance, TRY_CAST(date AS DATE) AS state_date, {flags}
    FROM work_state WHERE TRY_CAST(date AS DATE) IS NOT NULL GROUP BY ALL
)
SELECT f.incident_id, f.instance, failed_requests, first_failed_at, s.state_date,
       logins, started, completed, created, canceled, day_state, biweek_state
FROM failure f
LEFT JOIN state s ON s.instance = f.instance
    AND s.state_date = (SELECT max(x.state_date) FROM state x WHERE x.instance = f.instance AND x.state_date < CAST(f.first_failed_at AS DATE))
