"""Quality rules with risk-controlled cutoffs, in DataFrame operations alone.

Each rule rejects a document when a share (of symbols, repeated lines, ...) is above a cutoff.
The cutoffs come from documents that people marked as good: within a stratum, the strictest one
is taken for which an exact binomial test shows that it rejects at most a given share of good
documents. Cutoffs are tested from the loosest on, up to the first that fails, so the many
cutoffs of a rule need no correction; the error level is divided by the rules and strata.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 5
#: Shares are compared in steps of 1 / STEPS.
STEPS = 200

#: What each rule measures: one count as a share of another, larger for worse texts.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _shares() -> dict[str, Column]:
    """The share that each rule measures; 0 for a text without words."""
    return {name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for name, (a, b) in RULES.items()}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
            return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

        places = F.array_sort(F.transform(_let(placed, starts), lambda x: x["i"]))
        add = lambda state, i: F.struct(
            i.alias("last"), (state["n"] + F.least(F.lit(WINDOW), i - state["last"])).alias("n")
        )
        return F.aggregate(places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")), add, lambda state: state["n"])

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )
    repeated = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) < WINDOW, 0).otherwise(repeated)


def measure_texts(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the counts that the rules use, over each whole text (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    return documents.select(
        *keep,
        counts.alias("counts"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")).cast("long").alias("n_marks"),
    ).select(*keep, "counts.*", "n_symbols", "n_dup_lines", "n_marks")


def _at_most(k: Column, n: Column, rate: float) -> Column:
    """The chance that a binomial number of ``n`` trials at ``rate`` is at most ``k``, term by term."""
    first = F.struct((n * math.log(1 - rate)).alias("term"), F.exp(n * math.log(1 - rate)).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + math.log(rate / (1 - rate))
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    later = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(later, first, add, lambda state: state["sum"])


def fit_cutoffs(good: DataFrame, stratum: str, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """The cutoffs of each stratum, from the measured texts of good documents: stratum, cutoffs.

    With a chance of 1 - ``error``, no stratum has more than ``most_rejected`` of its good
    documents rejected. A stratum with too few good documents to show this for a rule does not
    get that rule.
    """
    rate = most_rejected / len(RULES)
    shares = F.array(*(F.struct(F.lit(name).alias("rule"), share.alias("share")) for name, share in _shares().items()))
    marked = good.select(F.col(stratum).alias("stratum"), F.explode(shares).alias("x")).select("stratum", "x.*")
    # A document is above all cutoffs that are below its own step.
    steps = marked.groupBy("stratum", "rule", F.ceil(F.least("share", F.lit(1.0)) * STEPS).alias("step")).count()
    own = Window.partitionBy("stratum", "rule")
    looser = F.sum("count").over(own.orderBy(F.desc("step")))
    # With the cutoff just below a step, all documents from that step up are rejected.
    tried = steps.withColumns({"n": F.sum("count").over(own), "rejected": looser})
    tests = tried.select("stratum").distinct().agg(F.count("*").alias("strata"))
    tried = tried.crossJoin(F.broadcast(tests)).withColumn("level", error / len(RULES) / F.col("strata"))
    safe = F.when(F.col("rejected") < F.col("n") * rate, _at_most(F.col("rejected"), F.col("n"), rate)).otherwise(1.0)
    # The strictest cutoff keeps the highest step whose rejection is not shown to be safe.
    kept = tried.withColumn("safe", safe <= F.col("level")).groupBy("stratum", "rule").agg(
        F.max(F.when(~F.col("safe"), F.col("step"))).alias("step"), F.first("n").alias("n"), F.first("level").alias("level")
    )
    # Rejecting no good document of n is itself only shown to be safe for a large enough n.
    enough = F.exp(F.col("n") * math.log(1 - rate)) <= F.col("level")
    return kept.where(enough).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", (F.coalesce("step", F.lit(0)) / STEPS).alias("cut")))).alias("cutoffs")
    )


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Measure every document and say whether it is kept: doc_id, the counts, base_failed, kept.

    ``labels`` has doc_id and quality; the documents with quality 1 are the good ones. A document
    fails at the base with under 10 words, or with over 20 % of its words in repeated windows;
    others are rejected by their stratum's cutoffs. A null stratum is a stratum of its own.
    Without good documents only the base applies. A null text is empty. Rows that repeat a
    doc_id count for themselves.
    """
    folder = scratch_path(documents.sparkSession, "quality")
    measure_texts(documents, "doc_id", stratum).write.parquet(folder)
    measured = documents.sparkSession.read.parquet(folder)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = measured.where(~base).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    cutoffs = fit_cutoffs(good, stratum, most_rejected, error)
    judged = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
    above = [F.coalesce(share > F.col("cutoffs")[name], F.lit(False)) for name, share in _shares().items()]
    rejected = F.when(base, True).otherwise(above[0] | above[1] | above[2] | above[3])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, base.alias("base_failed"), (~rejected).alias("kept"))
