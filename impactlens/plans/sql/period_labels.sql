SELECT feed, day, CAST(off AS INTEGER) AS "offset",
       CASE WHEN off BETWEEN 0 AND 57 AND off % 7 < 2 THEN lpad(CAST(off - off % 7 AS VARCHAR), 2, '0') END AS period,
       CASE WHEN off BETWEEN 0 AND 1 THEN 'target'
            WHEN off BETWEEN 0 AND 57 AND off % 7 < 2 THEN 'history' END AS role,
       count(*) AS rows, CAST(sum(requests) AS BIGINT) AS requests
FROM offs GROUP BY feed, day, off
