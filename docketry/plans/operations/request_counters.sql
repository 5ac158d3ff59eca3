SELECT if(grouping(r.flow) = 1, 'overall', 'flow') AS scope, coalesce(r.flow, 'ALL') AS flow,
       count(*) AS total, count(*) FILTER (is_ok) AS ok, count(*) FILTER (NOT is_ok) AS failed
FROM (${requests}) r
GROUP BY ROLLUP (r.flow)
