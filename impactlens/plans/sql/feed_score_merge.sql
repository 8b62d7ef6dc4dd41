-- Per instance: the score of each feed side by side, null where a feed lacks it.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
)
SELECT {entity},
       avg(anomaly_adj) FILTER (WHERE feed = 'simple') AS anomaly_adj_simple,
       avg(anomaly_adj) FILTER (WHERE feed = 'pfe') AS anomaly_adj_pfe
FROM d GROUP BY {entity}
