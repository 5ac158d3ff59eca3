-- Each distinct queue request whose page and page size are numbers, held to their limits.
SELECT min(request_id) AS request_id,
       params,
       greatest(1, coalesce(TRY_CAST(params.page AS BIGINT), 1)) AS page,
       least(100, greatest(1, coalesce(TRY_CAST(params.page_size AS INTEGER), 25))) AS page_size
FROM api_requests
WHERE params IS NOT NULL
  AND regexp_full_match(coalesce(params.page, ''), '(-?[0-9]{1,9})?')
  AND regexp_full_match(coalesce(params.page_size, ''), '(-?[0-9]{1,9})?')
GROUP BY params
