"""Build the full normalized catalog as lazy views or persisted relations."""

from __future__ import annotations

from functools import partial

from tableferry.catalog import (
    code,
    constraints,
    effort,
    indexes,
    objects,
    partitions,
    privileges,
)
from tableferry.sources.relations import RawCatalog, Relations
from tableferry.sources.store import Store


def normalize_catalog(raw: RawCatalog, corrected: bool = False) -> Relations:
    """Return the 18 normalized relations, keyed by name."""
    builders = {
        "schemas": objects.catalog_schemas,
        "tables": objects.catalog_tables,
        "columns": partial(objects.catalog_columns, corrected=corrected),
        "checks": partial(constraints.catalog_checks, corrected=corrected),
        "foreign_keys": constraints.catalog_foreign_keys,
        "keys": constraints.catalog_keys,
        "views": code.catalog_views,
        "functions": partial(code.catalog_functions, corrected=corrected),
        "sequences": objects.catalog_sequences,
        "index_columns": partial(indexes.catalog_index_columns, corrected=corrected),
        "indexes": indexes.catalog_indexes,
        "partitions": partial(partitions.catalog_partitions, corrected=corrected),
        "subpartitions": partial(partitions.catalog_subpartitions, corrected=corrected),
        "triggers": code.catalog_triggers,
        "table_privs": partial(privileges.catalog_table_privs, corrected=corrected),
        "column_privs": partial(privileges.catalog_column_privs, corrected=corrected),
        "segments": objects.catalog_segments,
        "migration_cost_estimate": partial(
            effort.migration_cost_estimate, corrected=corrected
        ),
    }
    return Relations(builders, lambda name: builders[name](raw))


def build_catalog(raw: RawCatalog, store: Store, corrected: bool = False) -> Relations:
    """Save and return all 18 relations, including empty ones, overwriting any previous build."""
    return store.save(normalize_catalog(raw, corrected))
