-- Per entity: home datacenter label, work-state flags and the score of each feed.
WITH d AS (
    SELECT 'simple' AS feed, * FROM ({detail_simple}) s
    UNION ALL
    SELECT 'pfe' AS feed, * FROM ({detail_pfe}) p
),
sc AS (
    SELECT {entity},
           avg(anomaly_adj) FILTER (WHERE feed = 'simple') AS anomaly_adj_simple,
           avg(anomaly_adj) FILTER (WHERE feed = 'pfe') AS anomaly_adj_pfe
    FROM d GROUP BY {entity}
),
st AS ({work_state_flags}),
dir AS (
    SELECT instance_name, min(datacenter_label COLLATE "binary") AS dc_origin
    FROM customer_directory GROUP BY instance_name
)
SELECT {entity_sc}, dir.dc_origin, st.day_state, st.biweek_state, sc.anomaly_adj_simple, sc.anomaly_adj_pfe
FROM sc
LEFT JOIN st USING ({entity})
LEFT JOIN dir ON sc.instance = dir.instance_name
