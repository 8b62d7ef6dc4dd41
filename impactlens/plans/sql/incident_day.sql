SELECT feed, any_value(incident_day) AS incident_day, count(*) AS kept_rows,
       count(*) FILTER (WHERE off BETWEEN 0 AND 57 AND off % 7 < 2) AS calendar_rows
FROM offs GROUP BY feed
