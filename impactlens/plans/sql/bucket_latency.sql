SELECT feed, instance, request_type, period, bucket, requests, latency, success_requests, success_latency FROM lat
