SELECT feed, instance, request_type, period, requests, error_rate, avg_time, success_time, avg_size
FROM wm WHERE period > 0
