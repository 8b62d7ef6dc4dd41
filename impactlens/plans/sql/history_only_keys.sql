SELECT feed, instance, request_type, depth, total_history FROM prof WHERE target_periods = 0
