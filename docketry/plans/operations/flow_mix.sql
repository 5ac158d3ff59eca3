SELECT flow, count(request_id) AS requests,
       requests / nullif(sum(requests) OVER (), 0) AS observed_share,
       coalesce(any_value(share), 0)::DOUBLE AS configured_share
FROM (${requests})
FULL JOIN (
    VALUES ('browseQueue', 0.30), ('openCase', 0.28), ('dashboard', 0.14), ('search', 0.10),
           ('createCase', 0.07), ('changeStatus', 0.06), ('addNote', 0.05)
) configured (flow, share) USING (flow)
GROUP BY flow
