WITH seen AS (
    SELECT instance FROM pfe_requests WHERE instance IS NOT NULL
    UNION
    SELECT instance FROM simple_requests WHERE instance IS NOT NULL
),
dir AS (
    SELECT instance_name, min(datacenter_label COLLATE "binary") AS dc_origin
    FROM customer_directory GROUP BY instance_name
)
SELECT s.instance, d.instance_name IS NOT NULL AS listed, d.dc_origin
FROM seen s LEFT JOIN dir d ON s.instance = d.instance_name
