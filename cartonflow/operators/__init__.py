"""Business transforms: DataFrames in, DataFrames out."""
