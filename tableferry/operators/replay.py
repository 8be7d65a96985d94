"""Evaluates calls to ported functions in bulk, once per distinct argument list.

A correlated aggregate over a key's earlier rows would join each call to every row with that key. It is rewritten
as a running aggregate over the sorted union of calls and rows, so a hot key does not cause a join explosion.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tableferry.execution import map_concurrently, materialize, union_all
from tableferry.functions import dialect
from tableferry.functions.arithmetic import SourceArithmetic
from tableferry.functions.dialect import (
    IDENTIFIER_PATTERN,
    find_unqualified_names,
    whole_match,
)
from tableferry.functions.names import quoted
from tableferry.operators.lookup import (
    Lookup,
    key_not_null_sql,
    join_lookups,
    materialize_keys,
)
from tableferry.operators.routines import PortedCode

RESULT = "ferry_result"

_AGGREGATE_SUBQUERY_PATTERN = (
    r"\(\s*SELECT\s+(?P<guarded>(?:COALESCE|IFNULL)\s*\()?"
    r"(?P<aggregate>(?P<function>SUM|COUNT|MIN|MAX)\s*\((?!\s*DISTINCT\b)[^()]+\))"
    r"(?(guarded),(?P<otherwise>[^()]+)\))"
    rf"\s+FROM\s+(?P<table>{IDENTIFIER_PATTERN})\s+WHERE\s+(?P<terms>[^()]+)\)"
)
_NON_CONJUNCTIVE_PATTERN = r"\b(?:OR|XOR|BETWEEN|CASE|GROUP|HAVING|ORDER|LIMIT|UNION)\b"


@dataclass(frozen=True)
class _RunningAggregate:
    """A single-aggregate subquery with equality predicates on parameters, one range ``bound`` and static filters."""

    table: str
    function: str
    aggregate: str
    otherwise: str
    equalities: list[tuple[str, str]]
    bound: tuple[str, str, str]
    filters: list[str]

    @classmethod
    def of(cls, routine: PortedCode) -> _RunningAggregate | None:
        """Parse the function's result expression as a running aggregate, or return None if it does not match."""
        subquery = whole_match(_AGGREGATE_SUBQUERY_PATTERN, routine.result)
        parameters = set(map(str.lower, routine.parameters))
        if not subquery or dialect.find(_NON_CONJUNCTIVE_PATTERN, subquery["terms"]):
            return None
        equalities, bounds, filters = [], [], []
        for predicate in dialect.split(r"\bAND\b", subquery["terms"]):
            comparison = whole_match(
                rf"({IDENTIFIER_PATTERN})\s*(=|[<>]=?)\s*({IDENTIFIER_PATTERN})",
                predicate,
            )
            if not find_unqualified_names(predicate) & parameters:
                filters.append(predicate)
            elif not comparison or find_unqualified_names(comparison[1]) & parameters:
                return None
            elif comparison[2] == "=":
                equalities.append((comparison[1], comparison[3]))
            else:
                bounds.append(comparison.groups())
        if (
            len(bounds) != 1
            or find_unqualified_names(subquery["aggregate"]) & parameters
        ):
            return None
        agg_function = subquery["function"].lower()
        agg_function, default = (
            ("sum", "0")
            if agg_function == "count"
            else (agg_function, subquery["otherwise"] or "NULL")
        )
        return cls(
            subquery["table"],
            agg_function,
            subquery["aggregate"],
            default,
            equalities,
            bounds[0],
            filters,
        )

    def results(self, args_df: DataFrame) -> DataFrame:
        """Return ``key_0`` and the aggregate result for each argument list."""
        bound_column, operator, bound_param = self.bound
        key_columns, key_params = (
            [pair[side] for pair in self.equalities] for side in (0, 1)
        )
        keys = [f"part_{position}" for position in range(len(key_columns))]
        predicate = " AND ".join(
            [key_not_null_sql([*key_columns, bound_column]), *self.filters]
        )
        source_df = args_df.sparkSession.table(self.table).where(predicate)
        totals_df = (
            source_df.groupBy(*map(F.expr, [*key_columns, bound_column]))
            .agg(F.expr(self.aggregate))
            .toDF(*keys, "at", "total")
        )
        calls_df = args_df.selectExpr(*key_params, bound_param, "key_0").toDF(
            *keys, "at", "key_0"
        )

        # A null bound matches no rows. On ties, a call sorts after the rows only if the bound is inclusive.
        bound_order = (
            F.asc_nulls_first("at") if "<" in operator else F.desc_nulls_first("at")
        )
        sort_columns = [bound_order, F.isnotnull("key_0") == ("=" in operator)]
        combined_df = totals_df.unionByName(
            calls_df, allowMissingColumns=True
        ).repartitionByRange(*keys, *sort_columns)
        blocks_df = materialize(combined_df.withColumn("block", F.spark_partition_id()))

        # A key may span multiple blocks (partitions). Seed each with a row holding the key's aggregate over prior blocks.
        agg_expr = F.expr(f"{self.function}(total)")
        prefix_window = (
            Window.partitionBy(*keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_df = (
            blocks_df.groupBy(*keys, "block")
            .agg(agg_expr.alias("total"))
            .withColumn("total", agg_expr.over(prefix_window))
        )
        block_window = (
            Window.partitionBy(*keys, "block")
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_df = blocks_df.unionByName(
            seed_df, allowMissingColumns=True
        ).withColumn(RESULT, agg_expr.over(block_window))
        results_df = running_df.where("key_0 IS NOT NULL").select(
            "key_0", "key_0.*", RESULT
        )
        return results_df.selectExpr(
            "key_0", f"coalesce({RESULT}, {self.otherwise}) AS {RESULT}"
        )


def call_function(routine: PortedCode, calls_df: DataFrame) -> DataFrame:
    """Add the function's exact ``RESULT`` to ``calls_df``. Parameters bind to columns by name, defaulting to null."""
    if routine.result is None:
        raise ValueError(f"{routine.name} is no ported function: {routine.error}")
    bindings = {
        name: quoted(name) if name in calls_df.columns else "string(NULL)"
        for name in routine.parameters
    }
    args_sql = ", ".join(
        [
            "0 AS ferry_call",
            *(f"{value} AS {quoted(name)}" for name, value in bindings.items()),
        ]
    )
    arithmetic = SourceArithmetic(calls_df.sparkSession)
    args_df = arithmetic.enter(
        calls_df.selectExpr(f"struct({args_sql}) AS key_0")
        .distinct()
        .select("key_0", "key_0.*")
    )
    running_agg = _RunningAggregate.of(routine)
    results_df = (
        running_agg.results(args_df)
        if running_agg
        else args_df.selectExpr("key_0", f"({routine.result}) AS {RESULT}")
    )
    return join_lookups(
        calls_df,
        {
            RESULT: Lookup(
                [f"struct({args_sql})"],
                materialize_keys(arithmetic.leave(results_df)),
                RESULT,
            )
        },
    )


def function_replay(calls_df: DataFrame, routines: Iterable[PortedCode]) -> DataFrame:
    """Replay recorded calls, adding the ``status`` of the function in ``object_name``: 'ported', 'manual' or 'missing'.

    Numeric and boolean results of ported functions go in ``number_result``, rounded to two decimal places.
    Other results go in ``text_result``.
    """
    functions = {
        routine.name: routine
        for routine in routines
        if routine.object_type == "FUNCTION"
    }
    callable_names = [name for name, routine in functions.items() if not routine.error]
    name_column = F.col("object_name")

    def build_report(
        df: DataFrame, status: str, number: str = "NULL", text: str = "NULL"
    ) -> DataFrame:
        result_exprs = (
            f"CAST({number} AS decimal(38,2)) AS number_result",
            f"string({text}) AS text_result",
        )
        return df.selectExpr(
            *map(quoted, calls_df.columns), f"{status} AS status", *result_exprs
        )

    def replay_calls(name: str) -> DataFrame:
        results_df = call_function(functions[name], calls_df.where(name_column == name))
        is_number = isinstance(
            results_df.schema[RESULT].dataType, NumericType | BooleanType
        )
        return build_report(
            results_df, "'ported'", **{"number" if is_number else "text": RESULT}
        )

    unported_df = calls_df.where(
        ~name_column.isin(callable_names).eqNullSafe(True)
    ).withColumn("is_known", name_column.isin(*functions))
    unported_report_df = build_report(unported_df, "IF(is_known, 'manual', 'missing')")
    return union_all(
        [
            unported_report_df,
            *map_concurrently(
                calls_df.sparkSession, replay_calls, callable_names
            ).values(),
        ]
    )
