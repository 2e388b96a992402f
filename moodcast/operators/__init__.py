"""DataFrame transforms: each takes and returns DataFrames and stays lazy."""
