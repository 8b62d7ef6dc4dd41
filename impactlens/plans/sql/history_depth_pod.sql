SELECT feed, dc, instance, request_type, CAST(count(DISTINCT period) AS INTEGER) AS depth
FROM cal WHERE period > 0 GROUP BY ALL
