"""Data-quality rules read from a table and applied to named target tables.

A rule is (rule_name, predicate, action, target_table). The predicate is a
SQL boolean over the target's columns; a false or null result is a
violation. ``warn`` rules only count; ``drop`` rules also remove violating
rows from the written target. A rule that cannot be evaluated (unknown
target, unknown action, bad predicate) reports an error and does not stop
the others.

The rules table is configuration, not data: it is read to the driver to
compile the predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.operators.silver import Expectation

ACTIONS = ("warn", "drop")


@dataclass(frozen=True)
class Rule:
    rule_name: str
    predicate: str | None
    action: str | None
    target_table: str | None


def load_rules(rules: DataFrame) -> list[Rule]:
    normalized = rules.select(
        "rule_name", "predicate", F.coalesce(F.lower(F.trim("action")), F.lit("warn")).alias("action"), "target_table"
    )
    return [Rule(r["rule_name"], r["predicate"], r["action"], r["target_table"]) for r in normalized.collect()]


def _check(rule: Rule, targets: dict[str, DataFrame]) -> str | None:
    if rule.target_table not in targets:
        return f"unknown target table: {rule.target_table}"
    if rule.action not in ACTIONS:
        return f"unknown action: {rule.action}"
    try:
        targets[rule.target_table].select(F.expr(rule.predicate).cast("boolean"))
    except Exception as exc:
        return f"invalid predicate: {str(exc).splitlines()[0]}"
    return None


def evaluate_rules(spark: SparkSession, rules: list[Rule], targets: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: rule_name, target_table, action, rows_checked, violations, error.

    Valid rules of a target are counted in a single aggregation pass. If that
    pass fails at run time, each rule is counted on its own so one failing
    predicate cannot hide the others' counts.
    """
    results: dict[str, tuple] = {}
    for rule in rules:
        err = _check(rule, targets)
        if err is not None:
            results[rule.rule_name] = (None, None, err)
    for name, df in targets.items():
        valid = [r for r in rules if r.target_table == name and r.rule_name not in results]
        if not valid:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(~Expectation(r.rule_name, r.predicate).holds()).alias(f"_v{i}") for i, r in enumerate(valid)
        ]
        try:
            row = df.agg(*aggs).first()
            for i, r in enumerate(valid):
                results[r.rule_name] = (row["_rows"], row[f"_v{i}"], None)
        except Exception:
            for r in valid:
                try:
                    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(~Expectation(r.rule_name, r.predicate).holds()).alias("v")).first()
                    results[r.rule_name] = (row["n"], row["v"], None)
                except Exception as exc:
                    results[r.rule_name] = (None, None, f"evaluation failed: {str(exc).splitlines()[0]}")
    rows = [(r.rule_name, r.target_table, r.action, *results[r.rule_name]) for r in rules]
    return spark.createDataFrame(
        rows, "rule_name string, target_table string, action string, rows_checked bigint, violations bigint, error string"
    )


def failed_rules(report: DataFrame) -> set[str]:
    """Names of the rules that ``evaluate_rules`` could not evaluate."""
    return {r["rule_name"] for r in report.where(F.col("error").isNotNull()).select("rule_name").collect()}


def apply_drop_rules(df: DataFrame, rules: list[Rule], target: str, failed: set[str] = frozenset()) -> DataFrame:
    """``df`` without rows that violate one of the target's drop rules; ``failed`` rules drop nothing."""
    keep = F.lit(True)
    for r in rules:
        if r.target_table == target and r.action == "drop" and r.rule_name not in failed and _check(r, {target: df}) is None:
            keep = keep & Expectation(r.rule_name, r.predicate).holds()
    return df.where(keep)
