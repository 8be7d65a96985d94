"""Constraint validation jobs. Parquet enforces no constraints, so each rule finds the rows a database would reject."""
