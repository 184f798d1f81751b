"""Whole jobs over a folder of platform tables. Each takes (spark, root, parameters...) and returns a DataFrame."""
