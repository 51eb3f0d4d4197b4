"""Query jobs of the catalogue, each a lazy function from DataFrames to a DataFrame."""
