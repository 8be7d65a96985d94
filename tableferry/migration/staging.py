"""Manage a migration's staging area, which stores its catalog and plan for the duration of a run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.catalog.build import normalize_catalog
from tableferry.execution import materialize, run_concurrently
from tableferry.functions.names import target_identifier
from tableferry.migration.log import ADD_IDENTITY, MigrationLog
from tableferry.plans.identities import ATTACHED, identity_plan
from tableferry.plans.plan import MigrationPlan, plan_scope
from tableferry.plans.refresh import plan_refresh
from tableferry.sources.folder import Folder, OwnedFolder
from tableferry.sources.relations import SCHEMA_KEY, TABLE_KEY, RawCatalog, Relations
from tableferry.sources.scan import ScanOptions
from tableferry.sources.store import Store

IDENTITIES = "identities"

# DDL template that turns a target column into an identity column.
ADD_IDENTITY_SQL = (
    "ALTER TABLE %s.%s ALTER COLUMN %s ADD GENERATED BY DEFAULT AS IDENTITY (START %s)"
)

_FINISHED_MARKER = "_finished"


@dataclass(frozen=True)
class PlanOptions:
    """Options for building a migration plan. Binary columns are migrated unless ``exclude_binary`` is set.

    ``geometry_type`` is the target type for spatial columns, and ``scans`` maps table names to size limits.
    """

    schemas: list[str]
    corrected: bool = False
    exclude_binary: bool = False
    geometry_type: str = "text"
    scans: Mapping[str, ScanOptions] = field(default_factory=dict)

    @classmethod
    def from_note(cls, metadata: dict[str, Any]) -> PlanOptions:
        return cls(
            **{
                **metadata,
                "scans": {
                    table: ScanOptions(**scan)
                    for table, scan in metadata["scans"].items()
                },
            }
        )

    def plan(self, raw_catalog: RawCatalog) -> MigrationPlan:
        """Build the default plan, with views disabled."""
        plan = plan_scope(
            raw_catalog, self.schemas, self.geometry_type, self.corrected
        ).switch_off("views")
        for table, options in self.scans.items():
            plan = plan.limit_scan(table, options)
        return plan.exclude_binary_columns() if self.exclude_binary else plan


class Staging:
    """The staged catalog and plan for one run. The log is stored outside the staging folder to survive cleanup."""

    def __init__(self, spark: SparkSession, folder: Folder):
        location, _, self.run_id = folder.path.rpartition("/")
        self.spark = spark
        self.folder = folder
        self.log = MigrationLog(Store(spark, f"{location}/log"))
        self._catalog = Store(spark, f"{folder.path}/catalog")
        self._plan = Store(spark, f"{folder.path}/plan")

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Staging:
        """Create a staging folder under ``location`` and start an empty log."""
        staging = cls(spark, OwnedFolder(spark, location, "staging"))
        staging.log.start(staging.run_id)
        return staging

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Staging:
        """Open a previous run's staging folder at ``path``."""
        return cls(spark, Folder(spark, path))

    @classmethod
    def unfinished(cls, spark: SparkSession, location: str) -> Staging | None:
        """Return the latest run's staging area at ``location`` if it has a plan and is unfinished, else None."""
        run_id = MigrationLog(Store(spark, f"{location}/log")).run_id
        staging = run_id and cls.open(spark, f"{location.rstrip('/')}/{run_id}")
        return (
            staging
            if staging and staging.plan and not staging.folder.exists(_FINISHED_MARKER)
            else None
        )

    @property
    def scope(self) -> PlanOptions:
        """The options used to prepare the run."""
        return PlanOptions.from_note(self._plan.notes["scope"])

    @property
    def catalog(self) -> Relations:
        """The normalized relations of the full staged catalog, as views over its snapshot."""
        tables = self._catalog.tables()
        return normalize_catalog(
            RawCatalog(tables, tables.__getitem__), self.scope.corrected
        )

    @property
    def plan(self) -> MigrationPlan:
        """The currently stored plan."""
        tables = self._plan.tables()
        return MigrationPlan(tables, tables.__getitem__)

    def save_catalog(self, raw_catalog: RawCatalog) -> RawCatalog:
        """Save a snapshot of the raw catalog and return a catalog backed by that snapshot."""
        self._catalog.replace(self._catalog.write_all(raw_catalog))
        return RawCatalog(raw_catalog, self._catalog.read)

    def save_plan(self, tables: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Save a full plan or only its edited tables."""
        self._plan.update(self._plan.write_all(tables), **metadata)

    def refresh(self, new_catalog: RawCatalog) -> None:
        """Rebuild the plan from a newer catalog with the same options, preserving edits to the stored plan."""
        self.save_plan(
            plan_refresh(self.plan, self.scope.plan(self.save_catalog(new_catalog)))
        )

    def finish(self) -> DataFrame:
        """Drop the staged catalog and plan, and return the log.

        The staging folder is dropped only if this run created it; a reopened folder is marked as finished instead.
        """
        if isinstance(self.folder, OwnedFolder):
            self.folder.drop()
        elif not self.folder.exists(_FINISHED_MARKER):
            self.folder.create_text(_FINISHED_MARKER, "")
        return self.log.read()


def migrate_prepare(
    spark: SparkSession,
    raw_catalog: RawCatalog,
    schemas: Collection[str],
    location: str,
    corrected: bool = False,
    edit: Callable[[MigrationPlan], MigrationPlan] = lambda plan: plan,
    **choices: Any,
) -> Staging:
    """Stage the full catalog and the plan for ``schemas`` with ``edit`` applied. Pass ``choices`` to ``PlanOptions``."""
    options = PlanOptions(sorted(schemas), corrected, **choices)
    staging = Staging.create(spark, location)
    plan = edit(options.plan(raw_catalog))
    run_concurrently(
        spark,
        lambda: staging.save_catalog(raw_catalog),
        lambda: staging.save_plan(plan, scope=asdict(options)),
    )
    return staging


def stage_server(
    spark: SparkSession,
    raw_catalog: RawCatalog,
    server: str,
    schemas: Collection[str],
    location: str,
    resume: bool = False,
    **choices: Any,
) -> Staging:
    """Prepare a run for one server. With ``resume``, continue any unfinished run at ``location`` using its plan."""
    if not (staging := resume and Staging.unfinished(spark, location)):
        return migrate_prepare(
            spark,
            raw_catalog.where(F.col("server_name") == server),
            schemas,
            location,
            **choices,
        )
    if staging.scope.schemas != sorted(schemas):
        raise ValueError(
            f"The unfinished run at {location} migrates {', '.join(staging.scope.schemas)}."
        )
    staging.log.start(staging.run_id)
    return staging


def _identity_failures(identities_df: DataFrame) -> DataFrame:
    identifiers = (
        target_identifier(F.col(name))
        for name in ("schema_name", "table_name", "column_name")
    )
    message_sql = """IF(status = 'wrong_type', 'an identity column must have an integer type',
                    'the start value does not fit the type of the column') AS error_message"""
    return identities_df.where(F.col("status") != ATTACHED).select(
        *SCHEMA_KEY,
        F.lit(ADD_IDENTITY).alias("operation"),
        F.col("table_name").alias("object_name"),
        F.col("column_name").alias("rule_name"),
        F.expr("bigint(NULL) AS n_rows"),
        F.format_string(ADD_IDENTITY_SQL, *identifiers, "start_value").alias(
            "failed_sql"
        ),
        F.expr(message_sql),
    )


def migrate_identity(
    plan: MigrationPlan,
    staging: Staging,
    corrected: bool = False,
    table_filter: Column | None = None,
) -> tuple[DataFrame, int]:
    """Replace the plan's sequences with identity columns where the key column supports it, and log failures.

    The attached ``identities`` and the remaining ``sequences`` are saved to the staged plan. Returns the
    result for each column and the failure count. ``table_filter`` restricts processing to matching tables.
    """
    results_df = materialize(
        identity_plan(
            plan if table_filter is None else plan.where(table_filter), corrected
        )
    )
    attached_df = results_df.where(F.col("status") == ATTACHED).drop("status")
    updates = {
        IDENTITIES: attached_df,
        "sequences": plan["sequences"].join(attached_df, TABLE_KEY, "left_anti"),
    }
    if IDENTITIES in plan:
        updates[IDENTITIES] = attached_df.unionByName(
            plan[IDENTITIES].join(results_df, TABLE_KEY, "left_anti")
        )

    def log_failures() -> int:
        failures_df = _identity_failures(results_df)
        if n_failures := failures_df.count():
            staging.log.append(failures_df)
        return n_failures

    _, n_failures = run_concurrently(
        staging.spark, lambda: staging.save_plan(updates), log_failures
    )
    return results_df, n_failures
