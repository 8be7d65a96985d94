"""Column expressions: identifiers, literals, type mapping, value conversion and partition keys."""
