SELECT feed, max(day) AS incident_day, count(*) AS kept_rows FROM clean GROUP BY feed
