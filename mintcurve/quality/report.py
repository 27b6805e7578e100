"""Define data quality checks and evaluate them together in a single query."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.functions.keys import KEY_COLUMN, pack_key, unpack_key
from mintcurve.operators import assertions
from mintcurve.operators.coverage import Coverage
from mintcurve.quality.rules import MoveBounds
from mintcurve.runtime import create_local_df


class Relations(Protocol):
    """A lookup of DataFrames by name, such as a dict, lazy models or a stored warehouse."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """An assertion about one relation. A failed ``error`` check stops a gated build.

    Row-level checks define the ``row_fails`` predicate. All others define ``violations``, whose
    rows are reduced to a count by the ``failures`` aggregate. Checks on daily relations may define
    two cheaper ways to compute the same count: ``from_coverage`` derives violations from the
    relation's :class:`Coverage`, and ``by_day`` returns them with their ``price_date``, so that
    dates can be validated independently.
    """

    relation: str
    kind: str
    target: str
    severity: str = "error"
    row_fails: Callable[[], Column] | None = None
    violations: Callable[[Relations], DataFrame] | None = None
    failures: str = "count(*)"
    from_coverage: Callable[[Coverage, Relations], DataFrame] | None = None
    by_day: Callable[[Relations], DataFrame] | None = None


def not_null(relation: str, column: str, severity: str = "error") -> Check:
    """Build a check that counts rows where ``column`` is null."""
    return Check(
        relation, "not_null", column, severity, lambda: F.expr(f"{column} IS NULL")
    )


def within_bounds(relation: str, bounds: MoveBounds, severity: str = "warn") -> Check:
    """Build a check that counts material price changes outside ``bounds``."""
    return Check(
        relation, "bounds", bounds.metric, severity, bounds.exceeded_materially
    )


def unique(relation: str, column: str) -> Check:
    """Build a check that counts duplicated values in ``column``."""
    return _build_check(relation, "unique", column, assertions.check_unique, column)


def unique_grain(relation: str, columns: Sequence[str]) -> Check:
    """Build a check that counts duplicated (printing, date) keys, named after the last column."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        if KEY_COLUMN not in columns:
            return assertions.check_unique_combination(df, columns)
        return unpack_key(assertions.check_unique_combination(pack_key(df), columns))

    return replace(
        _build_check(relation, "grain", columns[-1], find_duplicates),
        from_coverage=lambda coverage, _: coverage.repeats(),
        by_day=lambda relations: Coverage(relations[relation]).repeats(),
    )


def accepted_values(relation: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that counts distinct values not in ``accepted``."""
    find_violations = assertions.check_accepted_values
    return _build_check(
        relation, "accepted_values", column, find_violations, column, accepted
    )


def no_date_gaps(relation: str, column: str) -> Check:
    """Build a check that counts date ranges with no rows."""
    return replace(
        _build_check(relation, "date_gaps", column, assertions.check_date_gaps, column),
        from_coverage=lambda coverage, _: assertions.check_date_gaps(
            coverage.dates(), column
        ),
    )


def relationship(
    relation: str, target: str, parent: str, on: Mapping[str, str]
) -> Check:
    """Build a check that counts rows whose non-null foreign key has no match in ``parent``.

    ``on`` maps each parent key column to its name in ``relation``.
    """
    join_keys = list(on.values())

    def find_orphans(child_df: DataFrame, relations: Relations, **options) -> DataFrame:
        parent_df = relations[parent].selectExpr(
            *[f"{parent_key} AS {child_key}" for parent_key, child_key in on.items()]
        )
        if KEY_COLUMN not in join_keys:
            return assertions.check_relationship(
                child_df, parent_df, join_keys, **options
            )
        packed_dfs = pack_key(child_df), pack_key(parent_df)
        return unpack_key(
            assertions.check_relationship(*packed_dfs, join_keys, **options)
        )

    def find_orphans_by_day(relations: Relations) -> DataFrame:
        # Counting by key and day joins every row. Orphans are rare, so check distinct keys first.
        child_df = relations[relation]
        if find_orphans(child_df.select(*join_keys).distinct(), relations).isEmpty():
            child_df = child_df.limit(0)
        return find_orphans(child_df, relations, by=["price_date"])

    return Check(
        relation,
        "relationship",
        target,
        violations=lambda relations: find_orphans(relations[relation], relations),
        failures="coalesce(sum(row_count), 0)",
        from_coverage=lambda coverage, relations: find_orphans(
            coverage.spans, relations, weight="rows"
        ),
        by_day=find_orphans_by_day,
    )


def _build_check(
    relation: str, kind: str, target: str, find_violations: Callable, *args
) -> Check:
    return Check(
        relation,
        kind,
        target,
        violations=lambda relations: find_violations(relations[relation], *args),
    )


def precompute_coverage_checks(
    checks: Sequence[Check], daily_relations: Mapping[str, DataFrame]
) -> list[Check]:
    """Return ``checks`` with those on ``daily_relations`` resolved from a :class:`Coverage`.

    Eagerly scans each daily relation once and shares the result across all of its checks.
    """
    resolved_checks = {}
    for name, df in daily_relations.items():
        resolved_checks |= _resolve_checks_from_coverage(
            df, [check for check in checks if check.relation == name]
        )
    return [resolved_checks.get(check, check) for check in checks]


def _resolve_checks_from_coverage(
    df: DataFrame, checks: Sequence[Check]
) -> dict[Check, Check]:
    flag_columns = {
        check: f"_fails_{i}" for i, check in enumerate(checks) if check.row_fails
    }
    flagged_df = df.withColumns(
        {flag: check.row_fails() for check, flag in flag_columns.items()}
    )
    # No check needs the price totals, so null out prices to avoid shuffling them.
    unpriced_df = flagged_df.withColumn("market_price", F.lit(None))
    coverage = Coverage(unpriced_df, [F.col(flag) for flag in flag_columns.values()])
    resolved_checks = {
        check: replace(check, violations=partial(check.from_coverage, coverage))
        for check in checks
        if check.from_coverage
    }
    for check, count in zip(flag_columns, coverage.counts()):
        resolved_checks[check] = _with_failure_count(
            check, create_local_df(df.sparkSession, [(count,)], "n bigint")
        )
    return resolved_checks


def _with_failure_count(check: Check, count_df: DataFrame) -> Check:
    return replace(
        check, row_fails=None, violations=lambda _: count_df, failures="sum(n)"
    )


def build_quality_report(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its failure count, severity and status.

    All row-level checks on a relation share one scan, filtered to rows that fail at least one of
    them. Parquet statistics let that scan skip most of a valid table. Every check runs even if
    others fail.
    """
    row_checks = defaultdict(dict)
    result_dfs = []
    for check in checks:
        if check.row_fails:
            row_checks[check.relation][check] = check.row_fails()
        else:
            result_dfs.append(
                _aggregate_check_results(
                    check.violations(relations), {check: F.expr(check.failures)}
                )
            )
    for name, conditions in row_checks.items():
        failing_df = relations[name].filter(reduce(or_, conditions.values()))
        result_dfs.append(
            _aggregate_check_results(
                failing_df,
                {c: F.count_if(condition) for c, condition in conditions.items()},
            )
        )
    return reduce(DataFrame.union, result_dfs).selectExpr(
        "*", "if(failures = 0, 'pass', severity) AS status"
    )


def _aggregate_check_results(
    df: DataFrame, count_exprs: Mapping[Check, Column]
) -> DataFrame:
    """Aggregate the failure counts and unpivot them into one row per check."""
    counts_df = df.agg(F.array(*count_exprs.values()).alias("counts"))
    stack_args = ", ".join(
        f"'{check.relation}', '{check.kind}', '{check.target}', counts[{i}], '{check.severity}'"
        for i, check in enumerate(count_exprs)
    )
    return counts_df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (relation, check_kind, target, failures, severity)"
    )
