SELECT * FROM runs
