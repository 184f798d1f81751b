"""Single-purpose operators over DataFrames."""
