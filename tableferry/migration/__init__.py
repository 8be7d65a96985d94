"""End-to-end migrations: stage a plan, copy and validate a schema, log failures, and finalize."""
