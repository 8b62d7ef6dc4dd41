WITH served AS (
    SELECT * FROM pfe_requests UNION ALL SELECT * FROM simple_requests
),
origin AS (SELECT instance_name AS instance, min(datacenter_label) AS dc_origin FROM customer_directory GROUP BY ALL),
pairs AS (
    SELECT s.instance, s.dc, d.label AS dc_label, o.dc_origin,
           o.dc_origin IS NOT NULL AND lower(trim(o.dc_origin)) IS DISTINCT FROM lower(trim(d.label)) AS mismatch,
           coalesce(bool_or(CAST(s.ts AS DATE) > d.closed_on), false) AS served_after_close,
           EXISTS (SELECT 1 FROM datacenters h WHERE lower(trim(h.label)) = lower(trim(o.dc_origin)))
               AND NOT EXISTS (SELECT 1 FROM datacenters h WHERE lower(trim(h.label)) = lower(trim(o.dc_origin)) AND h.closed_on IS NULL)
               AS home_closed,
           CAST(coalesce(sum(s.requests), 0) AS BIGINT) AS requests
    FROM served s LEFT JOIN datacenters d USING (dc) LEFT JOIN origin o USING (instance)
    WHERE s.instance IS NOT NULL AND s.dc IS NOT NULL
    GROUP BY s.instance, s.dc, d.label, o.dc_origin
)
SELECT * FROM pairs WHERE mismatch OR served_after_close OR home_closed
