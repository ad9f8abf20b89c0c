"""The stages of the training-corpus pipeline: documents in, documents (at last, pieces) out.

Each takes the session, the documents that the stage before kept, and the folder of tables. Other
columns than those below come out unchanged, whatever their names. An empty table gives an empty
one, and repeated rows are treated alike except where copies go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm.language_id import UNDETERMINED, fit_language_filters, identify_languages, least_scores
from aulamart.llm.queries import tokenizer_file
from aulamart.llm.retrieval_packing import pack_documents
from aulamart.llm.shingle_join import join_shingles
from aulamart.llm.source_mixing import plan_mix, take_documents
from aulamart.llm.toxicity import fit_severity, grade_toxicity
from aulamart.session import scratch_path


#: The columns that stages read.
READ = ("doc_id", "text", "lang", "source")


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Documents whose other columns have names that no operator uses, and what restores the names."""
    names = {c: c if c in READ else f"other_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(c) for c, new in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a known language; null texts and those without letters or like no labelled text go."""
    docs, columns = _set_aside(docs)
    filters = fit_language_filters(docs)
    found = identify_languages(docs, filters).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0))
    least = F.broadcast(least_scores(docs, filters))
    like_labelled = (found["lang_pred"] == least["language"]) & (found["score"] >= least["least_score"])
    return found.join(least, like_labelled, "left_semi").select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely of the lowest grade of toxicity than above it; null texts are."""
    docs, columns = _set_aside(docs)
    model = fit_severity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return grade_toxicity(docs, model).where("NOT is_toxic").select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group that shares its 5-word shingles: the one with the smallest id.

    Rows are told apart by id and text together, so an id with two texts loses only the copy.
    """
    row = F.xxhash64("doc_id", "text")
    found = join_shingles(docs.select(row.alias("doc_id"), "text"), width=5, percent=80).where("n_shingles > 0")
    found = found.groupBy(F.col("doc_id").alias("row"), F.col("component_id").alias("component")).count()
    found.write.parquet(folder := scratch_path(spark, "near-duplicates"))
    found = spark.read.parquet(folder)
    ids = docs.select(row.alias("row"), F.col("doc_id").alias("id")).distinct()
    # Rows without an id come last.
    order = F.struct(F.col("id").isNull(), "id", "row")
    kept = found.join(ids, "row").groupBy("component").agg(F.min(order)["row"].alias("kept"))
    others = found.join(kept, "component").where("row <> kept").select("row")
    left = docs.join(others, row == others["row"], "left_anti")
    repeated = found.where("count > 1").select("row")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, row == repeated["row"], "left_anti").union(once)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; those without words are not taken."""
    docs, columns = _set_aside(docs)
    taken = take_documents(docs, plan_mix(docs)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), window=2048, end_id=1)
