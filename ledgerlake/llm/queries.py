"""Jobs of (spark, data_dir) over the tables documents, labels and embeddings.

Each applies one operator of this package, with the parameters used in
production, to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    exact_duplicates,
    infill,
    licenses,
    lines,
    mixing,
    near_duplicates,
    nearest,
    pieces,
    quality,
    secrets,
    sharding,
    spelling,
    toxicity,
)
from ledgerlake.llm.labelled import held_out
from ledgerlake.llm.storage import stored

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_PERCENT = 85


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words the mix takes of it and when, in training order."""
    docs = _table(spark, data_dir, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("bigint")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    first = F.get("places", F.lit(0))["time"].asc_nulls_last()
    return (
        mixing.plan_mix(sizes)
        .select("doc_id", "size", "source_size", "target", "taken", "source", "places")
        .repartitionByRange(first, F.xxhash64("doc_id"))
        .sortWithinPartitions(first)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of whole-number components, of every 20th vector."""

    def whole(x: Column) -> Column:
        # Rounding would make NaN and infinity finite; as NULL they keep their vector out.
        return F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double"))

    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels of those not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), model), TOXICITY_THRESHOLD)


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels of those not held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return _scored(docs, quality.quality_score(F.col("text"), model), QUALITY_THRESHOLD)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of equal row counts."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceTransducer.from_model(path)
    docs = _table(spark, data_dir, "documents")
    tokens = docs.select("doc_id", pieces.round_trip(F.col("text"), model).alias("tokens"))
    return tokens.select("doc_id", F.size("tokens.token_ids").alias("n_tokens"), "tokens.token_ids", "tokens.decoded")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(
        _table(spark, data_dir, "documents"), percent=NEAR_DUPLICATE_PERCENT
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates.find_copies(_table(spark, data_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    ).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: where the short ones stand, and the labels of all."""
    found = licenses.scan(_table(spark, data_dir, "documents"))
    short = F.filter("notices", lambda n: n["short"])
    starts = F.transform(short, lambda n: n["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(short).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(short).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier one."""
    docs = _table(spark, data_dir, "documents")
    return lines.without_lines(docs, lines.repeated_lines(docs, percent=80))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word with the form that it is a misspelling of; some letters are dropped on purpose."""
    words = stored(spelling.count_words(_table(spark, data_dir, "documents"), at_least=5, slip=199), "vocabulary")
    return spelling.group_variants(words, ratio=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind, where they stand, and how many look live."""
    found = secrets.scan(_table(spark, data_dir, "documents"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    patterns = F.filter("findings", lambda f: f["kind"] != "token")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("bigint").alias("n_live"),
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-middle form with digests of the output and of the text restored from it."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
