-- Shared prefix: the work state with its seven text flags read as booleans.
WITH ws AS (
    SELECT dc, date, instance,
           {flags}
    FROM work_state
)
