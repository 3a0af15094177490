"""Prepares a document table for language-model training, stage by stage.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)``, works on
all documents that the step before it kept, and returns a DataFrame; all but the last
return the columns of the input. ``run`` applies them to the table ``documents`` of a
folder and writes every result as Parquet under the shared working folder.

Columns beside ``doc_id``, ``text`` and ``source`` pass through untouched, whatever their names;
``n_chars`` follows the text when masking changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.llm import bpe, mixing, quality, queries, secret_scan, simhash
from seismic_spark.session import fresh_dir
from seismic_spark.sources.tables import read_table

_OWN = ("doc_id", "text", "source")


def _set_apart(docs: DataFrame) -> DataFrame:
    """Other columns under names that no operator uses."""
    return docs.select(*(F.col(f"`{c}`").alias(c if c in _OWN else f"_column_{i}") for i, c in enumerate(docs.columns)))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with their names."""
    return rows.select(*(F.col(c if c in _OWN else f"_column_{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    rows = _set_apart(docs)
    forest = quality.fit_quality_forest(rows, read_table(spark, base_dir, "labels"))
    return _restored(quality.with_quality(rows, forest).filter("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with near-equal SimHash keep the one with the smallest id.

    Rows that repeat entirely in id and text are one document; rows without an id all stay.
    """
    groups = simhash.simhash_groups(docs.select(*_OWN), shingle_words=4, distance=4)
    first = groups.filter("doc_id = component_id").select("doc_id")
    named = docs.filter("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.filter("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mask."""
    found = secret_scan.with_secret_spans(_set_apart(docs))
    masked = _restored(found.withColumn("text", secret_scan.masked()), docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources by their target weights."""
    return _restored(mixing.in_mixed_order(_set_apart(docs), mixing.mixed_slots(docs.select(*_OWN))), docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.

    ``slot`` and ``start`` give its place: sorted by them, the rows are in the order of the mix. Files do not
    keep the order of rows between them, so the places are worked out again from the documents.
    """
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = docs.select(*_OWN)
    places = mixing.mixed_slots(docs).select(F.col("doc_id").alias("_id"), "slot", "start")
    placed = docs.join(places, docs["doc_id"].eqNullSafe(places["_id"]))
    texts = placed.select("doc_id", "source", "slot", "start", F.coalesce("text", F.lit("")).alias("text"))
    decoded = bpe.with_decoded(bpe.with_token_ids(texts, ranks), ranks)
    return decoded.select(
        "doc_id",
        "source",
        "slot",
        "start",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.encode("text", "UTF-8")).alias("decodes"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir`` and return the last one's result in the order of the mix."""
    docs = read_table(spark, base_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("slot", "start")
