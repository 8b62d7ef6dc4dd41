SELECT feed, instance, request_type, depth, total_history, total_target,
       error_rate_history, error_rate_target, avg_time_history, avg_time_target,
       success_time_history, success_time_target, avg_size_history, avg_size_target
FROM prof
