"""The operators of this package, each run on a whole table of a folder of Parquet tables.

Every function takes the session and the folder and returns one row per document,
page or search result. Texts and token lists are reported as digests, so that results
can be compared between runs and engines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.llm import bpe, html_text, mixing, periodic_runs, pieces, quality, repeated_bytes, repeated_words, secret_scan, simhash, spelling, token_files, vector_search
from seismic_spark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each document, whether it fails the fixed rules, and whether it is kept."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    forest = quality.fit_quality_forest(documents, read_table(spark, base_dir, "labels"))
    return quality.with_quality(documents, forest).select(
        "doc_id", *quality.RULE_STATISTICS, "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash of four-word shingles and its group of documents within four bits."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    groups = simhash.simhash_groups(documents, shingle_words=4, distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize all documents into binary files and read back each one's position, length and checksum."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        manifest = token_files.write_token_files(documents, f.read(), end_id=2)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode them again, and report digests of both."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = bpe.with_token_ids(texts, ranks).drop("text")
    return bpe.with_decoded(tokens, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode them again, and report digests of both."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = pieces.with_piece_ids(texts, model).drop("text")
    return pieces.with_piece_text(tokens, model).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its longest one, and digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = periodic_runs.with_periodic_runs(documents.select("doc_id", "text")).drop("text")
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(order)["run"])
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )


def spelling_groups(documents: DataFrame) -> DataFrame:
    """The words of six letters or more that occur five times or more, each with the word it is probably a variant of."""
    words = spelling.word_counts(documents, min_letters=6, min_count=5)
    return spelling.spelling_variants(words, ratio=5).select("word", "form", "root", "n", "n_near", "form_n")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts of the basic kinds."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = secret_scan.with_secret_spans(documents).drop("text")
    count = lambda order: F.size(F.filter("secret_spans", lambda s: s["order"] == order)).cast("bigint")
    basic = len(secret_scan.BASE_RULES)
    return found.select(
        "doc_id",
        *(count(order).alias(f"n_{rule.kind}") for order, rule in enumerate(secret_scan.BASE_RULES)),
        F.sha2(secret_scan.span_list(kinds=basic), 256).alias("base_sha256"),
        secret_scan.span_list().alias("spans"),
    )


def mixed_source_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of each document in a training order that interleaves the sources by weight."""
    return mixing.mixed_slots(read_table(spark, base_dir, "documents", ["doc_id", "source", "text"]))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url", "html"])
    return html_text.with_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest(vectors, vectors.filter("id % 20 = 0"), k=20, relax=1.0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier document has."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return repeated_words.without_repeated_words(documents, length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")
    )


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return repeated_bytes.without_repeated_bytes(documents, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
