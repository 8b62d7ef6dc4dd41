-- Per feed and request type: instances judged, flagged raw, gated and flagged adjusted.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
)
SELECT feed, request_type, count(*) AS instances, CAST(sum(anomaly) AS BIGINT) AS flagged,
       count(anomaly_adj) AS gated_instances, CAST(coalesce(sum(anomaly_adj), 0) AS BIGINT) AS flagged_adj
FROM d GROUP BY feed, request_type
