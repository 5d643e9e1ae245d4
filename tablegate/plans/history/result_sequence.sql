-- The timed results, each with whether it and the same rule's previous result failed.
SELECT *, status = 'FAIL' AS fails, lag(status = 'FAIL', 1, false) OVER by_time AS failed_before,
    lead(run_time) OVER by_time AS next_time, row_number() OVER by_time AS place
FROM {{stored_results}}
WHERE run_time IS NOT NULL
WINDOW by_time AS (PARTITION BY dataset, rule ORDER BY run_time, run_id)
