-- Per feed and instance: mean adjusted flag over its keys (nulls skipped), keys, scored keys.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
)
SELECT feed, {entity}, avg(anomaly_adj) AS anomaly_adj, count(*) AS keys, count(anomaly_adj) AS scored_keys,
       CAST(sum(anomaly) AS BIGINT) AS flagged_keys, CAST(sum(anomaly_adj) AS BIGINT) AS flagged_keys_adj
FROM d GROUP BY feed, {entity}
