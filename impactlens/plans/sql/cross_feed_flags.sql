-- Per request key judged in either feed: both adjusted flags and where it is flagged.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
),
k AS (
    SELECT instance, request_type,
           max(anomaly_adj) FILTER (WHERE feed = 'pfe') AS anomaly_adj_pfe,
           max(anomaly_adj) FILTER (WHERE feed = 'simple') AS anomaly_adj_simple
    FROM d GROUP BY instance, request_type
)
SELECT *,
       CASE WHEN coalesce(anomaly_adj_pfe = 1, false) AND coalesce(anomaly_adj_simple = 1, false) THEN 'both'
            WHEN coalesce(anomaly_adj_pfe = 1, false) THEN 'pfe_only'
            WHEN coalesce(anomaly_adj_simple = 1, false) THEN 'simple_only'
            ELSE 'neither' END AS flagged_in
FROM k
