"""Silver cleaning: typing, time parts, currency conversion and string standardisation.

All steps are projections of built-in expressions, so they fuse into one
whole-stage-codegen span over the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import money
from paylake.functions.parsing import parse_amount, parse_event_time, parse_flag, utc_date, utc_hour
from paylake.functions.text import strip_spaces
from paylake.schema import SILVER_COLUMNS

RATE_TYPE = "decimal(9,4)"


def cast_columns(df: DataFrame) -> DataFrame:
    """Type the raw ``amount`` and ``is_online`` text and parse ``timestamp`` into ``txn_timestamp``.

    Text that does not parse becomes NULL (never an error), so the quality rules
    see it.  The raw ``timestamp`` column stays until the cleaning step drops it.
    """
    return df.withColumns({
        "amount": parse_amount("amount"),
        "is_online": parse_flag("is_online"),
        "txn_timestamp": parse_event_time("timestamp"),
    })


def with_time_parts(df: DataFrame, ts: str = "txn_timestamp") -> DataFrame:
    """Add ``txn_date`` and ``txn_hour``, the UTC calendar date and hour of ``ts``."""
    return df.withColumns({"txn_date": utc_date(ts), "txn_hour": utc_hour(ts)})


@dataclass(frozen=True)
class Rates:
    """US-dollar rates per currency code, put into the plan as a literal map (no join, no shuffle)."""

    inline: dict[str, Decimal]

    @classmethod
    def from_table(cls, fx_rates: DataFrame) -> "Rates":
        """Rates from a (currency, usd_per_unit) table, which has a row for each currency in use."""
        rows = fx_rates.select("currency", F.col("usd_per_unit").cast(RATE_TYPE).alias("usd_per_unit")).collect()
        return cls({r["currency"]: r["usd_per_unit"] for r in rows})

    @classmethod
    def of(cls, mapping: dict[str, str | Decimal]) -> "Rates":
        return cls({k: Decimal(str(v)) for k, v in mapping.items()})

    def rate(self, currency: Column) -> Column:
        """The rate of a currency code, NULL for codes without one."""
        if not self.inline:
            return F.lit(None).cast(RATE_TYPE)
        pairs = [part for code, rate in sorted(self.inline.items()) for part in (F.lit(code), F.lit(rate).cast(RATE_TYPE))]
        return F.try_element_at(F.create_map(*pairs), currency)


def to_usd(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate``, rounded half away from zero to cents; ``amount`` itself without a rate.

    The product is exact (fixed point).  Amounts beyond fixed point have no cents as doubles and multiply as such.
    """
    converted = F.coalesce(F.round(money(amount) * rate, 2).cast("double"), F.round(amount.cast("double") * rate.cast("double"), 2))
    return F.when(rate.isNotNull(), converted).otherwise(amount.cast("double"))


def convert_currency(df: DataFrame, rates: Rates, amount: str = "amount",
                     currency: str = "currency", out: str = "amount_usd") -> DataFrame:
    """Add ``amount_usd``: the amount times its currency's rate, rounded half away from zero to cents.

    The currency must match a rate code exactly (case and spaces count).  Any
    other code, including USD and NULL, passes the amount through unrounded.
    A NULL amount gives NULL.
    """
    return df.withColumn(out, to_usd(F.col(amount), rates.rate(F.col(currency))))


# Standardisation spec: column -> case mapping applied after trimming spaces.
DEFAULT_STANDARDIZE = {
    "merchant_name": None,
    "merchant_category": "lower",
    "status": "lower",
    "country": "upper",
}


def standardize_strings(df: DataFrame, spec: dict[str, str | None] | None = None) -> DataFrame:
    """Trim leading/trailing spaces (U+0020 only) and map case per ``spec``.

    Tabs, no-break spaces and inner spaces stay.  Columns not in the spec
    (currency, card type, identifiers) are untouched.
    """
    spec = DEFAULT_STANDARDIZE if spec is None else spec
    exprs = {}
    for name, case in spec.items():
        c = strip_spaces(name)
        if case == "lower":
            c = F.lower(c)
        elif case == "upper":
            c = F.upper(c)
        exprs[name] = c
    return df.withColumns(exprs)


def clean_transactions(bronze: DataFrame, rates: Rates, run_at: Column | None = None) -> DataFrame:
    """Turn bronze rows into typed, converted, standardised silver-shaped rows; nothing is dropped.

    The same steps as ``cast_columns``, ``with_time_parts``, ``convert_currency`` and
    ``standardize_strings``, composed into a single projection.
    """
    typed = bronze.select(
        *[c for c in bronze.columns if c not in ("amount", "is_online")],
        parse_amount("amount").alias("amount"),
        parse_flag("is_online").alias("is_online"),
        parse_event_time("timestamp").alias("txn_timestamp"),
    )
    std = {name: F.col(name) for name in DEFAULT_STANDARDIZE}
    for name, case in DEFAULT_STANDARDIZE.items():
        c = strip_spaces(name)
        std[name] = F.lower(c) if case == "lower" else F.upper(c) if case == "upper" else c
    return with_derived(typed.withColumns(std), rates, run_at)


# Columns of a cleaned row that follow from its others or are the same in all rows of a run.
DERIVED_COLUMNS = ["txn_date", "txn_hour", "amount_usd", "_silver_timestamp"]


def with_derived(df: DataFrame, rates: Rates, run_at: Column | None = None) -> DataFrame:
    """Silver-shaped rows from cleaned ones without their ``DERIVED_COLUMNS``."""
    stamp = run_at if run_at is not None else F.current_timestamp()
    exprs = {
        "txn_date": utc_date("txn_timestamp"),
        "txn_hour": utc_hour("txn_timestamp"),
        "amount_usd": to_usd(F.col("amount"), rates.rate(F.col("currency"))),
        "_silver_timestamp": stamp.cast("timestamp"),
    }
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in SILVER_COLUMNS])
