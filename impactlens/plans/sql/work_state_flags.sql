SELECT instance, bool_or(logins) AS logins, bool_or(started) AS started, bool_or(completed) AS completed,
       bool_or(created) AS created, bool_or(canceled) AS canceled, bool_or(day_state) AS day_state,
       bool_or(biweek_state) AS biweek_state
FROM ws WHERE instance IS NOT NULL GROUP BY instance
