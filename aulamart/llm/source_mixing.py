"""Mixing of sources to target weights by Pareto order sampling.

A source's target is shared out so that longer documents are taken more often: a document's
expected copies grow with a power of its length, up to a limit. Every document gets the whole
part of its expected copies for certain. The fractional part f is its inclusion probability for
one copy more: documents are ranked by (u / (1 - u)) / (f / (1 - f)), with u a random number that
depends on the document alone, and taken in this order until their words fill the rest of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import scratch_path

#: Ranks are cut into so many ranges, twice: the second cut is finer than any source needs.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space (space and U+0009 to U+000D); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(total: float, weights: dict, limits: dict) -> dict:
    """``total`` by weights; what is above a limit goes to the others, until none is above."""
    shares, left, free = {}, total, [name for name in weights if limits[name] > 0]
    while free:
        unit = left / sum(weights[name] for name in free)
        full = [name for name in free if unit * weights[name] > limits[name]]
        if not full:
            shares |= {name: unit * weights[name] for name in free}
            break
        shares |= {name: limits[name] for name in full}
        left -= sum(limits[name] for name in full)
        free = [name for name in free if name not in shares]
    return {name: shares.get(name, 0.0) for name in weights}


def allocate_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Each source's words in a mix of ``share`` times all words.

    Sources in code-point order, null last, take ``weights`` in turn. No target passes ``most``
    times its source's size; what is above goes to the other sources by their weights.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    by_name = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    return share_out(share * sum(sizes.values()), by_name, {name: most * sizes[name] for name in names})


def _length() -> Column:
    """The class of a document's length: its words' binary logarithm, rounded down; -1 without words."""
    return F.when(F.col("size") > 0, F.length(F.bin("size")) - 1).otherwise(-1)


def _random(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))


def _position() -> Column:
    """A document's place between 0 and 1 in its source's Pareto order."""
    rank = F.col("u") / (1 - F.col("u")) / F.col("odds")
    return rank / (1 + rank)


def _cut(documents: DataFrame) -> DataFrame:
    """The place up to which each source's documents are taken: source, cut.

    ``documents`` has source, position, size, and rest, the words that its source still needs.
    Sums over ranges of places lead to the range that holds the cut, so that only its few
    documents are ranked one by one. The words taken come as near to ``rest`` as whole
    documents in this order can.
    """
    by_source = Window.partitionBy("source")
    left = documents.withColumn("low", F.lit(0.0))
    for width in (1.0 / RANGES, 1.0 / RANGES**2):
        ranges = left.withColumn("range", F.floor(F.col("position") / width))
        sums = ranges.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        sums = sums.withColumn("before", F.sum("words").over(by_source.orderBy("range")) - F.col("words"))
        # The last range that begins before the need is met.
        found = sums.where("before = 0 OR before < rest").groupBy("source").agg(F.max(F.struct("range", "before")).alias("at"))
        found = found.select(F.col("source").alias("of"), "at.range", "at.before")
        here = F.col("source").eqNullSafe(F.col("of")) & (ranges["range"] == found["range"])
        left = ranges.join(F.broadcast(found), here).select(
            "source", "position", "size", (F.col("rest") - F.col("before")).alias("rest"), (found["range"] * width).alias("low")
        )
    upto = F.sum("size").over(by_source.orderBy("position"))
    near = left.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    lows = left.groupBy("source").agg(F.first("low").alias("low"))
    highs = near.groupBy(F.col("source").alias("of")).agg(F.max("position").alias("high"))
    both = lows.join(highs, F.col("source").eqNullSafe(F.col("of")), "left")
    return both.select("source", F.coalesce("high", "low").alias("cut"))


def plan_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    length_power: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """How to take each source: source, length, source_size, target, whole, odds, cut.

    Expected copies grow with the power ``length_power`` of a document's length, up to ``most``;
    a power of 0 takes all documents of a source alike. The driver keeps a few numbers for each
    source and each doubling of lengths. See ``take_documents``, which needs the same ``seed``.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "mix")
    sized = documents.select("source", word_count(F.col("text")).alias("size"), _random(seed).alias("u"))
    sized.withColumn("length", _length()).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    words: dict[str | None, dict[int, int]] = {}
    for row in sized.groupBy("source", "length").agg(F.sum("size").alias("size")).collect():
        words.setdefault(row["source"], {})[row["length"]] = row["size"]
    sizes = {source: sum(lengths.values()) for source, lengths in words.items()}
    rows = []
    for source, target in allocate_targets(sizes, weights, share, most).items():
        lengths = words[source]
        by_length = {k: size * 2.0 ** (k * length_power) for k, size in lengths.items()}
        taken = share_out(target, by_length, {k: most * size for k, size in lengths.items()})
        copies = {k: taken[k] / size if size else 0.0 for k, size in lengths.items()}
        whole = {k: int(copies[k] + 1e-9) for k in lengths}
        rest = target - sum(whole[k] * size for k, size in lengths.items())
        for k in lengths:
            part = copies[k] - whole[k]
            odds = part / (1 - part) if part > 1e-9 else 0.0
            rows.append((source, k, sizes[source], target, whole[k], odds, rest))
    plan = spark.createDataFrame(
        rows, "source string, length int, source_size long, target double, whole int, odds double, rest double"
    )
    ranked = _with_plan(sized, plan).where("odds > 0 AND size > 0")
    cuts = _cut(ranked.select("source", _position().alias("position"), "size", "rest"))
    cuts = {r["source"]: r["cut"] for r in cuts.collect()}
    return spark.createDataFrame(
        [(*row[:6], cuts.get(row[0], -1.0)) for row in rows],
        "source string, length int, source_size long, target double, whole int, odds double, cut double",
    )


def _with_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with their row of the plan, which has one short row for each source and class of lengths."""
    plan = plan.withColumnsRenamed({"source": "of", "length": "of_length"})
    here = documents["source"].eqNullSafe(plan["of"]) & (documents["length"] == plan["of_length"])
    return documents.join(F.broadcast(plan), here).drop("of", "of_length")


def take_documents(documents: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Each document with size, source_size, target, copies and taken (its words in the mix).

    ``documents`` has doc_id, text and source; other columns of the names above are replaced. A
    source's taken words differ from its target by half a document at most. A null source is a
    source of its own; texts without words, and null texts, have size 0. Rows that are equal in
    doc_id and text are taken alike, and so count as one document here. Reruns take the same documents.
    """
    added = ("size", "source_size", "target", "copies", "taken", "whole", "odds", "cut", "u", "length")
    sized = documents.drop(*added).withColumns({"size": word_count(F.col("text")), "u": _random(seed)})
    sized = sized.withColumn("length", _length())
    ranked = _with_plan(sized, plan)
    one_more = (F.col("odds") > 0) & (_position() <= F.col("cut"))
    copies = F.when(F.col("size") > 0, F.col("whole") + one_more.cast("int")).otherwise(0)
    ranked = ranked.withColumn("copies", copies)
    return ranked.withColumn("taken", F.col("size") * F.col("copies")).drop("whole", "odds", "cut", "u", "length")
