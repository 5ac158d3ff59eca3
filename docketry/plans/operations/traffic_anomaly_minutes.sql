WITH minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS minute, flow, count(*) AS requests,
           count(*) FILTER (status IS NULL OR status >= 500) AS errors,
           median(usable_ms) AS median_ms
    FROM (${requests})
    GROUP BY ALL
)
SELECT *,
       median(median_ms) OVER (PARTITION BY flow) AS baseline_ms,
       coalesce(median_ms > 5 * baseline_ms, false) AS slow,
       errors >= 2 AND 5 * errors >= requests AS failing
FROM minutes
