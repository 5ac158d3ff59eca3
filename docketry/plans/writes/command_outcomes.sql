SELECT seq, op,
       CASE
           WHEN reason IS NULL THEN if(op = 'status', 200, 201)
           WHEN reason = 'unknown_op' THEN 404
           WHEN reason = 'unknown_case' THEN if(op = 'status', 404, 500)
           ELSE 400
       END AS code,
       reason
FROM (${judged_commands})
