"""Rule-based quality filter whose cutoffs keep a promise about good documents.

Signals are counted with column expressions only. In every stratum the rules'
cutoffs are tightened step by step, as long as labelled documents prove that few
good ones are rejected by all rules together: the exact binomial probability of
seeing so few rejections, if the true rate were above the limit, is below the
error allowed. As the steps are fixed beforehand and end at the first failure,
they share one error (fixed-sequence testing), so that a few hundred labels are
enough for a small stratum. The error is only split over strata and over the
orders in which rules are tightened, and all promises hold together with the
stated confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idcensus.llm.corpus import WORD_SEPARATORS
from idcensus.session import ensure_checkpoint_dir

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 3

# What each rule measures, and the cutoffs that it may take. A document is
# rejected if its value lies above the cutoff.
RULES = {
    "symbols_per_char": ("n_symbols / greatest(word_chars, 1)", (0.02, 0.05, 0.1, 0.2, 0.3)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.1, 0.2, 0.3, 0.4, 0.5)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.1, 0.2, 0.3, 0.4, 0.5)),
    "chars_per_word": ("word_chars / greatest(n_words, 1)", (8.0, 10.0, 12.0, 15.0, 20.0)),
}

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of every whole text; a null text has no words, lines or symbols.

    Repeated windows are found by sorting the hashes of a text's word windows,
    and only in texts that have any, so no row leaves its task.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"),
        F.array_remove(F.split(text, WORD_SEPARATORS), "").alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"))
    rows = rows.select(
        "doc_id", "stratum", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    rows = rows.withColumn("windows", windows).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("places", places).drop("windows")
    twice = F.filter("places", lambda p, i: (F.get("places", i - 1)["h"] == p["h"])
                     | (F.get("places", i + 1)["h"] == p["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda p: p["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")),
        lambda a: a["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("places")


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly; 1 from the mean on, where no test can succeed."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    total = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), F.exp(first).alias("sum")),
        lambda a, i: F.struct((a["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
                              (a["sum"] + F.exp(a["term"] + F.log((n - i + 1) / i) + odds)).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, total).otherwise(F.lit(1.0))


def step_orders() -> list[list[tuple[str, float]]]:
    """Orders in which cutoffs are tightened: rule by rule, loose to strict, each time with another rule first."""
    rules = list(RULES)
    return [[(rule, cutoff) for rule in rules[i:] + rules[:i] for cutoff in sorted(RULES[rule][1], reverse=True)]
            for i in range(len(rules))]


def safe_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.02,
                 error: float = 0.05) -> DataFrame:
    """The lowest safe cutoff per ``stratum`` and ``rule``; no row where none is proven safe.

    ``labels`` has ``doc_id`` and ``quality``; rows with quality 1 are good
    documents. In each stratum at most ``max_rejected`` of those that pass the base
    rule are rejected by all cutoffs together, with probability ``1 - error`` at
    least. Of the orders of tightening, all of them safe, a stratum takes the one
    that rejects most documents of quality 0.
    """
    orders = step_orders()
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").alias("_known")).agg(
        F.max(F.col("quality") == 1).alias("good"))
    rows = measured.where(f"NOT ({BASE_FAILED})").join(known, F.col("doc_id") == F.col("_known"))
    # A document rejected at one step stays so at all later ones; 0 stands for none.
    firsts = F.explode(F.array(*[
        F.struct(F.lit(i).alias("order"), F.array_position(
            F.array(*[F.expr(RULES[rule][0]) > cutoff for rule, cutoff in steps]), True).alias("first"))
        for i, steps in enumerate(orders)]))
    counted = rows.select("stratum", "good", firsts.alias("f")).groupBy("stratum", "f.order", "f.first").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    steps = F.array(*[F.array(*[F.struct(F.lit(at).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"))
                                for at, (rule, cutoff) in enumerate(steps, 1)]) for steps in orders])
    there = F.col("first").between(1, F.col("s.step"))
    tests = counted.select("*", F.explode(F.get(steps, F.col("order"))).alias("s")).groupBy(
        "stratum", "order", "s.step", "s.rule", "s.cutoff").agg(
        F.sum("good").alias("n"), F.sum(F.when(there, F.col("good")).otherwise(0)).alias("k"),
        F.sum(F.when(there, F.col("bad")).otherwise(0)).alias("bad"))
    # Strata too small to prove anything need no share of the error.
    provable = tests.where(F.pow(F.lit(1 - max_rejected), "n") <= error / len(orders))
    made = provable.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    chance = binomial_cdf(F.col("k"), F.col("n"), max_rejected)
    failed = chance * F.col("strata") * len(orders) > error
    so_far = Window.partitionBy("stratum", "order").orderBy("step")
    safe = provable.join(F.broadcast(made)).withColumn("failed", F.max(failed).over(so_far)).where("NOT failed")
    taken = safe.groupBy("stratum", "order").agg(
        F.max("bad").alias("bad"), F.max("step").alias("step"), F.collect_list(F.struct("rule", "cutoff")).alias("cutoffs"))
    best = taken.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("bad", "step", -F.col("order"))).alias("cutoffs"))
    return best.select("stratum", F.explode("cutoffs").alias("c")).groupBy("stratum", "c.rule").agg(
        F.min("c.cutoff").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """Signals of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. Other documents are kept unless a signal lies above the cutoff of
    their stratum (a null stratum is one of its own). Without labels no cutoff is
    proven safe and only the base rule rejects. Repeated rows stay; columns other
    than ``doc_id``, ``text`` and the stratum are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = signals(docs, stratum).checkpoint()
    cutoffs = safe_cutoffs(measured, labels, max_rejected, error).groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rows = measured.join(cutoffs, measured["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    above = [F.coalesce(F.expr(value) > F.col("cutoffs")[rule], F.lit(False)) for rule, (value, _) in RULES.items()]
    failed = F.expr(BASE_FAILED)
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ~F.array_contains(F.array(*above), True)).drop("_stratum", "cutoffs")
