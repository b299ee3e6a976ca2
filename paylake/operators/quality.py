"""Declarative data-quality rules, verdicts, deduplication and quarantine.

Rules come from a catalogue table (order, name, target column, check kind,
argument), so adding or retuning a rule is a data change, not a code change.
A rule whose input is NULL fails: no record can slip past both the accepted and
the quarantined outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.schema import SILVER_COLUMNS

CHECK_KINDS = ("greater_than", "less_than", "not_null", "one_of")


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    target: str
    kind: str
    arg: str | None

    def check(self, schema: T.StructType) -> Column:
        """The rule as a never-NULL boolean column."""
        col = F.col(self.target)
        numeric = isinstance(schema[self.target].dataType, T.NumericType)
        if self.kind in ("greater_than", "less_than"):
            bound = F.lit(Decimal(self.arg)) if numeric else F.lit(self.arg)
            test = col > bound if self.kind == "greater_than" else col < bound
        elif self.kind == "not_null":
            test = col.isNotNull()
        elif self.kind == "one_of":
            test = col.isin([v for v in (self.arg or "").split(",")])
        else:
            raise ValueError(f"unknown check kind {self.kind!r} for rule {self.name}")
        return F.coalesce(test, F.lit(False))


# The seven default rules, in order (the catalogue table normally supplies them).
DEFAULT_RULES = [
    Rule(1, "dq_valid_amount", "amount_usd", "greater_than", "0"),
    Rule(2, "dq_valid_amount_ceiling", "amount_usd", "less_than", "50000"),
    Rule(3, "dq_no_null_txn_id", "transaction_id", "not_null", None),
    Rule(4, "dq_no_null_user", "user_id", "not_null", None),
    Rule(5, "dq_valid_status", "status", "one_of", "completed,pending,failed"),
    Rule(6, "dq_valid_timestamp", "txn_timestamp", "not_null", None),
    Rule(7, "dq_valid_currency", "currency", "one_of", "USD,EUR,GBP,CAD"),
]


def rules_from_table(catalogue: DataFrame) -> list[Rule]:
    """Read the rule catalogue (rule_order, rule_name, target_column, check_kind, check_arg)."""
    rows = catalogue.orderBy("rule_order").collect()
    return [Rule(int(r["rule_order"]), r["rule_name"], r["target_column"], r["check_kind"], r["check_arg"])
            for r in rows]


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean flag per rule (in rule order) and ``_dq_passed``, their AND."""
    flags = [r.check(df.schema) for r in rules]
    passed = F.lit(True)
    for flag in flags:
        passed = passed & flag
    return df.select("*", *[f.alias(r.name) for f, r in zip(flags, rules)], passed.alias("_dq_passed"))


def failure_reason(rules: list[Rule]) -> Column:
    """Names of the failed rules in rule order, joined by ``", "``."""
    return F.concat_ws(", ", *[F.when(~F.col(r.name), F.lit(r.name)) for r in rules])


def deduplicate(flagged: DataFrame, key: str = "transaction_id",
                columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``; rows with a NULL key all survive.

    The survivor of a key is the greatest row under: passing first, then the
    greatest ``_source_file`` (later batch folders win), then the greatest
    values of the remaining columns in output order with NULL lowest, so the
    choice is total and repeatable.  It is computed as ``max(struct(...))`` per
    key: an aggregate with a map-side partial step, so a key with millions of
    copies is reduced inside every map task before the shuffle instead of
    being gathered whole into one task.  The struct holds every column once and
    leaves out the key.  A NULL key is paired with a row-unique number, so
    id-less rows never merge and need no second pass.
    """
    columns = columns or flagged.columns
    leading = ["_dq_passed", "_source_file"]
    ordered = F.struct(*leading, *[c for c in columns if c not in (key, *leading)])
    solo = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return (flagged.withColumn("__solo", solo)
            .groupBy(key, "__solo").agg(F.max(ordered).alias("__best"))
            .select(*[F.col(c) if c == key else F.col(f"__best.{c}").alias(c) for c in columns]))


def accepted(survivors: DataFrame) -> DataFrame:
    """Survivors passing every rule, without flags or verdict: the silver rows."""
    return survivors.where(F.col("_dq_passed")).select(*SILVER_COLUMNS)


def quarantined(survivors: DataFrame, rules: list[Rule]) -> DataFrame:
    """Survivors failing any rule, with flags, verdict and the failure reason."""
    return survivors.where(~F.col("_dq_passed")).withColumn("_quarantine_reason", failure_reason(rules))
