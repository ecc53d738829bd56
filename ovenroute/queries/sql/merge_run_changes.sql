SELECT * FROM corrected_runs
