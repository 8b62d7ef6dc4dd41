-- Per judged key of both feeds: raw and adjusted flags with the volume gate.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
)
SELECT feed, instance, request_type, anomaly, anomaly_adj, total_history, entity_total_max, total_in_stat FROM d
