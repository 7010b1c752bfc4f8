"""Graph query and data operators over DataFrames."""
