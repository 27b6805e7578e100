"""Market analyses over wide DataFrames from the models or a warehouse."""
