"""Tables outlive the process that wrote them, and amounts of any length pass the cleaning."""

import os
import subprocess
import sys

from paylake.functions.parsing import parse_amount
from paylake.operators.cleaning import Rates, clean_transactions
from paylake.schema import LANDING_SCHEMA, SILVER_TABLE
from paylake.sources.catalog import Lakehouse
from paylake.streaming import landing as streams
from paylake.operators.quality import DEFAULT_RULES
from pyspark.sql import functions as F

from tests.test_streaming import RATES, line, put

FIRST_RUN = """
import sys
from paylake.session import build_session
from paylake.operators.quality import DEFAULT_RULES
from paylake.sources.catalog import Lakehouse
from paylake.streaming import landing
from tests.test_streaming import RATES
root = sys.argv[1]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.sql.warehouse.dir": root + "/warehouse"})
spark.sparkContext.setCheckpointDir(root + "/shared")
landing.maintain_silver_and_gold(spark, Lakehouse(spark, "restart_test", root + "/lake"), root + "/landing", root + "/ckpt",
                                 RATES, DEFAULT_RULES, relative_to=root)
"""


def test_second_process_keeps_what_the_first_stored(spark, scratch):
    # No row of the first batch is rejected, so its quarantine table is empty.
    put(scratch, "landing/batch_00/part 1.csv", [line("T1"), line("T2")])
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", FIRST_RUN, scratch], check=True, cwd=repo, env=os.environ | {"PYTHONPATH": repo})
    put(scratch, "landing/batch_01/b.csv", [line("T3"), line("T1", ts="2024-01-02 09:00:00"), line("T4", ts="bad")])
    lake = Lakehouse(spark, "restart_test", scratch + "/lake")
    streams.maintain_silver_and_gold(spark, lake, scratch + "/landing", scratch + "/ckpt", RATES, DEFAULT_RULES, relative_to=scratch)
    silver = {r.transaction_id: (str(r.txn_date), r._source_file) for r in lake.read(SILVER_TABLE).collect()}
    assert silver == {"T1": ("2024-01-02", "landing/batch_01/b.csv"), "T2": ("2024-01-01", "landing/batch_00/part 1.csv"),
                      "T3": ("2024-01-01", "landing/batch_01/b.csv")}


def test_long_amounts_never_stop_the_job(spark):
    texts = ["999999999999999999", "12345678901234567890", "0.00000000001", "1.005", "1" + "0" * 60]
    row = {c: None for c in LANDING_SCHEMA.fieldNames()}
    raw = spark.createDataFrame([row | {"amount": t, "currency": c} for t in texts for c in ("USD", "EUR")], LANDING_SCHEMA)
    bronze = raw.withColumn("_ingest_timestamp", F.current_timestamp()).withColumn("_source_file", F.lit("f"))
    got = {(r.amount, r.currency): r.amount_usd for r in clean_transactions(bronze, Rates.of({"EUR": "2"})).collect()}
    for text in texts:
        assert got[float(text), "USD"] == float(text)
        assert abs(got[float(text), "EUR"] - round(2 * float(text), 2)) <= 1e-9 * float(text)
    assert spark.range(1).select(parse_amount(F.lit("1,204.50")).alias("a")).first().a is None
