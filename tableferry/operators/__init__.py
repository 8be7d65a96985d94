"""Table-level operators: type conversion, row numbering, clustering, merging, comparison and profiling."""
