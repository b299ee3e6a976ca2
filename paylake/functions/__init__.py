"""Scalar column expressions: parsers, exact money arithmetic, text and hashing helpers."""

from paylake.functions.money import MONEY, exact_mean, exact_ratio, money, pct, round_money, round_to_double
from paylake.functions.parsing import parse_amount, parse_event_time, parse_flag, utc_date, utc_hour
from paylake.functions.text import batch_of_path, strip_spaces, strip_whitespace

__all__ = [
    "MONEY", "exact_mean", "exact_ratio", "money", "pct", "round_money", "round_to_double",
    "parse_amount", "parse_event_time", "parse_flag", "utc_date", "utc_hour",
    "batch_of_path", "strip_spaces", "strip_whitespace",
]
