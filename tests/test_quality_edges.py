"""One changed field per row: the amount in USD and the rules it fails."""

import pytest

from paylake.operators.cleaning import Rates, clean_transactions
from paylake.operators.quality import DEFAULT_RULES, apply_rules
from tests.rows import bronze

RATES = Rates.of({"EUR": "1.08", "GBP": "1.27", "CAD": "0.74"})

CASES = [
    ({"amount": "0.00"}, 0.0, ["dq_valid_amount"]),
    ({"amount": "-5.00"}, -5.0, ["dq_valid_amount"]),
    ({"amount": "0.004"}, 0.004, []),
    ({"amount": "49999.99"}, 49999.99, []),
    ({"amount": "50000.00"}, 50000.0, ["dq_valid_amount_ceiling"]),
    ({"amount": "40000.00", "currency": "GBP"}, 50800.0, ["dq_valid_amount_ceiling"]),
    ({"amount": "60000.00", "currency": "CAD"}, 44400.0, []),
    ({"amount": "0.75", "currency": "CAD"}, 0.56, []),
    ({"currency": "EUR"}, 10.8, []),
    ({"amount": None}, None, ["dq_valid_amount", "dq_valid_amount_ceiling"]),
    ({"amount": "n/a"}, None, ["dq_valid_amount", "dq_valid_amount_ceiling"]),
    ({"transaction_id": None}, 10.0, ["dq_no_null_txn_id"]),
    ({"user_id": None}, 10.0, ["dq_no_null_user"]),
    ({"status": "COMPLETED"}, 10.0, []),
    ({"status": None}, 10.0, ["dq_valid_status"]),
    ({"timestamp": "2024-02-30 00:00:00"}, 10.0, ["dq_valid_timestamp"]),
    ({"timestamp": "2024-01-01T12:00:00"}, 10.0, ["dq_valid_timestamp"]),
    ({"currency": "eur"}, 10.0, ["dq_valid_currency"]),
    ({"currency": None}, 10.0, ["dq_valid_currency"]),
    ({"is_online": "maybe"}, 10.0, []),
    ({"amount": "-1.00", "status": "refunded", "currency": "JPY"}, -1.0,
     ["dq_valid_amount", "dq_valid_status", "dq_valid_currency"]),
]


@pytest.fixture(scope="module")
def flagged(spark):
    df = apply_rules(clean_transactions(bronze(spark, *[c for c, _, _ in CASES]), RATES), DEFAULT_RULES)
    return df.collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_row(flagged, i):
    change, usd, failed = CASES[i]
    row = next(r for r in flagged if r.transaction_id == (change.get("transaction_id", f"T{i}")))
    assert row.amount_usd == usd
    got = [r.name for r in DEFAULT_RULES if not row[r.name]]
    assert got == failed
    assert row._dq_passed == (not failed)
    assert all(row[r.name] is not None for r in DEFAULT_RULES)


def test_standardisation(spark):
    df = clean_transactions(bronze(spark, {"merchant_name": "  Café\tCorner  ", "merchant_category": " FUEL ",
                                           "status": " Completed ", "country": " us", "currency": " USD",
                                           "card_type": "CREDIT "}), RATES)
    r = df.first()
    assert (r.merchant_name, r.merchant_category, r.status, r.country, r.currency, r.card_type) == (
        "Café\tCorner", "fuel", "completed", "US", " USD", "CREDIT ")
