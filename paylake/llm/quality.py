"""Quality rules whose cutoffs come with a guarantee.

Each rule scores a document by one share: of symbols, repeated lines or repeated word runs.  A labelled holdout tells how often
a cutoff would reject a good document.  A cutoff is certified in a stratum if an exact binomial test shows
that this happens with less than the allowed probability; the allowance is split over the rules, and the error
level over all tests (Bonferroni), so that with the given confidence every certified cutoff keeps its promise at once.
Of the certified cutoffs the one that best tells bad from good is used.  Without one the rule rejects nothing there.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.plans.staging import stage

#: Score of each rule, and the cutoffs that are tested.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)
SPACE = r"\x20\x09-\x0D"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts; NULL counts as empty.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_lines`` (lines
    with a word) and ``n_dup_lines`` (those equal to an earlier one); ``n_repeat_words`` (words in runs of three that
    occur twice or more in the text).
    """
    others = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    cut = docs.select(*others, words.alias("words"), lines.alias("lines"),
                      F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    # Runs of three words by hash, then the places of those that occur again: neighbours after sorting.
    runs = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    hashed = cut.select(*others, F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                        "n_symbols", F.size("lines").alias("n_lines"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), runs.alias("runs"))
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"),
                     F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at")))))
    sorted_ = hashed.withColumn("ordered", ordered).drop("runs")
    again = F.filter("ordered", lambda r, k: (r.run == F.get("ordered", k + 1).run) | F.coalesce(
        r.run == F.get("ordered", k - 1).run, F.lit(False)))
    placed = sorted_.withColumn("places", F.sort_array(F.transform(again, lambda r: r["at"]))).drop("ordered")
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3)))),
                          F.lit(0), lambda a, b: a + b)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines")
    return placed.select(*others, *(F.col(c).cast("long").alias(c) for c in counts),
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, moved up by eight so that it is exact to twelve digits from 0 on."""
    y = n + 9.0
    series = (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    steps = n + 1.0
    for i in range(2, 9):
        steps = steps * (n + float(i))
    return series - F.log(steps)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of k successes or fewer among n, each with probability p; 1 if k is not below the mean.

    Terms are summed from k downwards, as far as they can matter (twelve standard deviations).
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * log(p) + (n - k) * log(1 - p))
    steps = F.least(k, F.ceil(12 * F.sqrt(n * p) + 50)).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), steps), F.struct(F.lit(0.0).alias("sum"), first.alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"),
                              (a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term")), lambda a: a["sum"])
    return F.when(k >= n * p, 1.0).otherwise(total)


def certified_cutoffs(spark: SparkSession, scored: DataFrame, risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """The chosen cutoff of each ``stratum`` and ``rule``, where there is a certified one.

    ``scored`` has a row for each labelled document: stratum, good (boolean) and a score named after each rule.
    Certified cutoffs of all rules together reject less than ``risk`` of a stratum's good documents, for all strata
    at once with a probability of 1 - ``error``.  NULL labels and scores don't count.
    """
    tests = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), (F.col(rule) > cutoff).alias("rejected"))
                                for rule in RULES for cutoff in CUTOFFS)))
    counted = stage(spark, scored.where("good IS NOT NULL").select("stratum", "good", tests.alias("test")).select("stratum", "good", "test.*")
                    .groupBy("stratum", "rule", "cutoff").agg(
                        F.count_if("good").cast("double").alias("n_good"), F.count_if(F.expr("good AND rejected")).cast("double").alias("lost"),
                        F.count_if(~F.col("good")).alias("n_bad"), F.count_if(F.expr("NOT good AND rejected")).alias("caught")), "cutoff-tests")
    chance = binomial_at_most(F.col("lost"), F.col("n_good"), risk / len(RULES))
    certified = counted.where((chance <= error / max(counted.count(), 1)) & (F.col("caught") > 0))
    best = Window.partitionBy("stratum", "rule").orderBy(F.desc(F.col("caught") / F.col("n_bad") - F.col("lost") / F.col("n_good")), F.desc("cutoff"))
    return certified.withColumn("place", F.row_number().over(best)).where("place = 1").select("stratum", "rule", "cutoff")


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """Counts and verdict for every document.

    ``labels`` has ``id`` and ``quality`` (1 good, 0 bad).  Returns a row for each row of ``docs``: ``id``, ``row_key``
    (hash of id and text), the counts of ``measure``, ``base_failed`` (under 50 words, or more than half of them in
    repeated runs) and ``kept``.  A document that passes the base rules is dropped if a score exceeds its stratum's
    certified cutoff.  NULL and empty texts fail the base rules; a NULL stratum is a stratum of its own.  An id that
    is labelled differently in several rows counts as bad.
    """
    source = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("row_key"),
                         F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col(text).alias("text"))
    counts = stage(spark, measure(source), "quality")
    scored = counts.withColumns({rule: F.expr(f"try_divide({score.replace(' / ', ', ')})") for rule, score in RULES.items()})
    scored = scored.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    known = labels.groupBy(F.col(id).alias("id")).agg((F.min("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(spark, scored.where(~F.col("base_failed")).join(known, "id"), risk, error)
    cutoffs = stage(spark, cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")
    exceeds = F.lit(False)
    for rule in RULES:
        exceeds |= F.coalesce(F.col(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(False))
    return (scored.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~exceeds)
            .drop("stratum", "cutoffs", *RULES))
