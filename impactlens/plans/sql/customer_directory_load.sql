SELECT instance_name, min(datacenter_label COLLATE "binary") AS dc_origin, count(*) AS entries
FROM customer_directory GROUP BY instance_name
