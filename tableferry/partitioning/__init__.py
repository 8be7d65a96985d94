"""List, range and hash partitioning: row routing, partitioned writes and partition pruning."""
