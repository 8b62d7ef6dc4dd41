SELECT feed, instance, request_type, depth AS weeks,
       requests_mean, requests_sd, error_rate_mean, error_rate_sd, avg_time_mean, avg_time_sd,
       success_time_mean, success_time_sd, avg_size_mean, avg_size_sd
FROM kp
