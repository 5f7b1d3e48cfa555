"""DataFrame transformations. Each function takes and returns DataFrames and stays lazy."""
