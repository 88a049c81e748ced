"""Size-bounded sharding using extendible hashing.

A bucket holds the documents whose hash starts with its prefix. Only buckets over the byte limit
are split, on the next bit, so all other shards stay stable as the corpus grows. A bucket id is its
prefix with a leading 1 bit: bucket 1 is the root, and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.session import get_shuffle_partitions
from tillsight.storage import materialize, materialize_with_metrics

# High hash bits come from the id. Low bits come from the text, to separate rows with the same id.
_HASH_BITS = 62
_TEXT_BITS = 20

# Number of additional hash bits indexed by each directory level after the first.
_LEVEL_BITS = 8


@dataclass(frozen=True)
class ShardLayout:
    """The non-empty buckets and the directory that maps hash prefixes to them.

    `buckets` has `shard`, `depth`, `prefix`, `n_documents`, `n_bytes` and `oversized`. `directory`
    maps a prefix length in bits to a lookup table from `slot` (a prefix of that length) to `shard`.
    There is usually one level. Extra levels subdivide individual slots, so that one deep bucket
    doesn't double the whole directory.
    """

    buckets: DataFrame
    directory: dict[int, DataFrame]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a `shard` column to the documents this layout was planned for."""
        df = docs.drop("shard").select(_row_hash(), F.struct("*").alias("row"))
        df = df.withColumn("found", F.lit(None).cast("long"))
        for depth, level_df in self.directory.items():
            df = lookup(
                df.withColumn("slot", _hash_prefix("hash", depth)),
                level_df,
                "slot",
                "left",
            )
            df = df.select("hash", "row", F.coalesce("found", "shard").alias("found"))
        return df.select("row.*", F.col("found").alias("shard"))


def plan_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> ShardLayout:
    """Split buckets until each holds at most `max_bytes` of UTF-8 text.

    A single text, or a group of rows with the same id and text, cannot be split. If it exceeds the
    limit, it gets its own shard, flagged `oversized`. Null texts count as zero bytes, and null ids
    are hashed like any other id.

    Texts are scanned once. Splits are based on byte totals per prefix, with multiple bits per pass.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_df, total_bytes = materialize_with_metrics(
        docs.select(
            _row_hash(), F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes")
        ),
        "coalesce(sum(n_bytes), 0)",
    )
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + 2
    levels, directory = [], {}
    while True:
        buckets_df, n_overflowing = materialize_with_metrics(
            _split_buckets(pending_df, min_depth, max_depth, max_bytes),
            f"count_if(splits AND depth = {max_depth})",
        )
        levels.append(buckets_df.filter("NOT splits"))
        slots_expr = f"sequence(shiftleft(shard, {max_depth} - depth), shiftleft(shard, {max_depth} - depth) + "
        slots_expr += f"(shiftleft(1L, {max_depth} - depth) - 1))"
        directory[max_depth] = materialize(
            levels[-1].selectExpr(f"explode({slots_expr}) AS slot", "shard")
        )
        if not n_overflowing:
            break
        overflow_df = buckets_df.filter(f"splits AND depth = {max_depth}").selectExpr(
            "shard AS slot"
        )
        keyed_df = pending_df.withColumn("slot", _hash_prefix("hash", max_depth))
        pending_df = materialize(
            lookup(keyed_df, overflow_df, "slot", "left_semi").drop("slot")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _LEVEL_BITS, _HASH_BITS)

    buckets_df = reduce(DataFrame.union, levels).selectExpr(
        "shard",
        "depth",
        "substr(bin(shard), 2) AS prefix",
        "n_documents",
        "n_bytes",
        f"n_bytes > {max_bytes} AS oversized",
    )
    return ShardLayout(buckets_df, directory)


def write_shards(docs: DataFrame, folder: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write one Parquet file per shard under `documents/shard=N` and return the manifest.

    The buckets are written last, as `manifest`. Neither table may already exist. All columns are
    preserved except an existing `shard` column, and empty input produces no shards. See
    `plan_shards` for how nulls and duplicates are handled.
    """
    layout = plan_shards(docs, max_bytes)
    # Bucket ids are nearly consecutive, so modulo partitioning is more even than hash partitioning.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = (F.col("shard") % n_partitions).cast("int")
    base_writer = layout.assign(docs).repartitionById(n_partitions, partition_id).write
    # A partitioned write of empty input produces no files, which would lose the schema.
    writer = (
        base_writer if layout.buckets.isEmpty() else base_writer.partitionBy("shard")
    )
    writer.parquet(f"{folder}/documents")
    layout.buckets.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents with their `shard` column, which supports partition pruning."""
    stored_df = spark.read.parquet(f"{folder}/documents").drop("shard")
    return spark.read.schema(stored_df.schema.add("shard", "long")).parquet(
        f"{folder}/documents"
    )


def find_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """Return the rows with `doc_id`, scanning only the shards whose prefix matches its hash."""
    prefix_length = F.least("depth", F.lit(_HASH_BITS - _TEXT_BITS))
    prefix_matches = F.left("prefix", prefix_length) == F.substr(
        F.bin("hash"), F.lit(2), prefix_length
    )
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    probe_df = manifest_df.withColumns(
        {"doc_id": F.lit(doc_id), "text": F.lit("")}
    ).select("*", _row_hash())
    (shard_ids,) = probe_df.filter(prefix_matches).agg(F.collect_list("shard")).first()
    stored_df = read_shards(spark, folder)
    return stored_df.filter(
        F.col("shard").isin(shard_ids) & (F.col("doc_id") == doc_id)
    )


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets reached by splitting within the depth range, each with a `splits` flag."""
    agg_exprs = [
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    sibling_window = Window.partitionBy(F.shiftright("shard", 1))
    parent_splits = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    return (
        df.selectExpr("1 AS n_documents", "n_bytes", "hash AS low", "hash AS high")
        .groupBy(_hash_prefix("low", max_depth).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))"))
        .groupBy(F.expr(f"shiftright(slot, {max_depth} - depth) AS shard"), "depth")
        .agg(*agg_exprs)
        .withColumn("reached", parent_splits | (F.col("depth") == 0))
        .filter("reached")
        .withColumn("splits", F.expr(f"n_bytes > {max_bytes} AND low < high"))
    )


def _row_hash() -> Column:
    """Return the row hash with a leading 1 bit, so that each of its prefixes is a bucket id."""
    id_hash = (
        f"shiftrightunsigned(xxhash64(bigint(doc_id)), {64 - _HASH_BITS + _TEXT_BITS})"
    )
    text_hash = f"shiftrightunsigned(xxhash64(text), {64 - _TEXT_BITS})"
    return F.expr(
        f"{1 << _HASH_BITS} | shiftleft({id_hash}, {_TEXT_BITS}) | {text_hash} AS hash"
    )


def _hash_prefix(column: str, n_bits: int) -> Column:
    return F.shiftright(column, _HASH_BITS - n_bits)
