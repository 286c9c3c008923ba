-- uses: judged_responses
SELECT response_id, feed, request_key, status_code, verdict FROM judged_responses
