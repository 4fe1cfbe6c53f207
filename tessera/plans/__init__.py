"""Whole jobs over a folder of input tables, one module per area; each job takes the session and
the folder and returns a DataFrame, and SQL constants beside the jobs state the same results."""
