SELECT dataset, run_id, run_time, checks, round_even(1e4 * passed / checks, 0) / 100 AS pass_rate, score
FROM {{score_history}} JOIN (SELECT DISTINCT run_id, run_time FROM {{stored_results}}) USING (run_id)
WHERE run_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY run_time DESC, run_id DESC) = 1
