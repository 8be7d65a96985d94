"""Grants to migrate. The administrator is excluded as a grantee and is always recorded as the grantor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.sources.relations import COLUMN_KEY, RawCatalog

ADMINISTRATOR = "root"

MENTIONS_ADMINISTRATOR = f"contains(lower(grantee), '{ADMINISTRATOR}')"
IS_ADMINISTRATOR = rf"startswith(grantee, '\'{ADMINISTRATOR}\'@')"


def carried_grants(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return the table and column grants to migrate. Table grants have a null ``column_name``.

    Any grantee containing the administrator's name is excluded, even as a substring of another user or host name.
    ``corrected`` excludes only the administrator account.
    """
    exclude_condition = IS_ADMINISTRATOR if corrected else MENTIONS_ADMINISTRATOR
    grants = raw.user("grants").where(f"NOT {exclude_condition}")
    return grants.selectExpr(
        *COLUMN_KEY,
        "privilege_type AS privilege",
        f"'{ADMINISTRATOR}' AS grantor",
        "grantee",
        "is_grantable = 'YES' AS grantable",
    )


def catalog_table_privs(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return table-level grants."""
    return (
        carried_grants(raw, corrected).where("column_name IS NULL").drop("column_name")
    )


def catalog_column_privs(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return column-level grants."""
    return carried_grants(raw, corrected).where("column_name IS NOT NULL")
