"""Jobs over a source folder of raw extracts: each takes (spark, source_dir) and returns a DataFrame."""
