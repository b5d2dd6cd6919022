"""Table operators: DataFrames in, DataFrame out, no actions."""
