"""DataFrame transformations and the fit functions that compute their parameters.

Fitting runs Spark jobs and returns a small object whose size is independent of the row
count. Applying that object is a projection with no shuffle, so it also works on streaming DataFrames.
"""
