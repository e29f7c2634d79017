"""DataFrame transformations that return DataFrames or fitted values whose size is bounded by the model."""
