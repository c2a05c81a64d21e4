"""Jobs: each takes (spark, base_dir) with the four base tables under base_dir
and returns the job's result DataFrame."""
