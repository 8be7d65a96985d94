"""Normalize a fleet's raw catalogs into 18 relations that describe what the target must contain.

Every function takes a ``RawCatalog`` and includes ``server_name`` in every key to keep servers separate.
Pass ``corrected=True`` to preserve information that the standard rules would lose.
"""
