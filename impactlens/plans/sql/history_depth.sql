SELECT feed, instance, request_type, depth FROM kp
