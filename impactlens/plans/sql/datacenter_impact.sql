-- Instance scores rolled up to the home datacenter label.
WITH s AS ({impact_summary})
SELECT dc_origin, count(*) AS instances,
       count(anomaly_adj_simple) AS scored_simple, avg(anomaly_adj_simple) AS score_simple,
       count(anomaly_adj_pfe) AS scored_pfe, avg(anomaly_adj_pfe) AS score_pfe
FROM s GROUP BY dc_origin
