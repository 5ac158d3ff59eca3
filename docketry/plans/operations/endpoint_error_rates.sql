SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, service, method,
       array_to_string([if(s SIMILAR TO '[0-9]+', ':id', s) FOR s IN string_split(path, '/')], '/')
           AS endpoint,
       count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors,
       count(*) FILTER (status IS NULL) AS unanswered,
       server_errors / requests AS error_rate,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (${log_requests})
GROUP BY hour, service, method, endpoint
