"""Models for training and scoring on DataFrames."""
