SELECT feed, dc, ts, instance, request_type, status, requests, total_time, total_size FROM clean
