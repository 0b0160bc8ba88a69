"""Transformations that build the published marts from source DataFrames."""
