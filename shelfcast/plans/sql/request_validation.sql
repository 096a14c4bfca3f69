SELECT request_id, endpoint, verdict, effective_limit FROM judged_requests
