FROM audit_runs UNION ALL BY NAME FROM quality_runs
