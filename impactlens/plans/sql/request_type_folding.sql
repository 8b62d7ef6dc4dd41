WITH exact_flags AS ({exact}),
folded_flags AS ({folded}),
seen AS ({keys})
SELECT s.feed, s.instance, s.request_type, s.folded_type,
       e.anomaly_adj AS anomaly_adj_exact, f.anomaly_adj AS anomaly_adj_folded
FROM seen s
LEFT JOIN exact_flags e ON (s.feed, s.instance, s.request_type) = (e.feed, e.instance, e.request_type)
LEFT JOIN folded_flags f ON (s.feed, s.instance, s.folded_type) = (f.feed, f.instance, f.request_type)
