"""Split a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents that share a hash prefix. It is therefore an unbiased sample of the
corpus regardless of source sizes, and when the corpus grows only the shards that overflow
change. The directory is built from sizes alone; the texts are shuffled once, for the write.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.operators.skew import lookup_join
from firmroll.session import get_shuffle_partitions
from firmroll.sources import storage
from firmroll.sources.parquet import write_scratch

SHARD_BYTES = 32 * 1024**2

# A document hash takes its high bits from the ID hash and its low bits from the text hash. The text
# bits matter only when the rows sharing an ID, or with a null ID, exceed the shard size limit.
_ID_BITS, _TEXT_BITS = 40, 20
_HASH_BITS = _ID_BITS + _TEXT_BITS

# Number of successive splits of each oversized bucket resolved in one pass over the sizes.
_BITS_PER_PASS = 10

_DIRECTORY, _SHARDS = "directory", "shards"


@dataclass(frozen=True)
class ShardedCorpus:
    """A stored corpus: its shard directory, and its rows as ``shard`` and ``document``."""

    directory: DataFrame
    rows: DataFrame


def build_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Build the shard directory, with one row per shard.

    The columns are ``shard``, ``depth``, ``prefix``, ``documents``, ``bytes`` and ``oversized``.

    All documents start in one bucket. Only buckets larger than ``limit`` bytes are split, on the
    next bit of the hash. A row's size is its UTF-8 text length plus eight bytes for its ID; null
    text counts as zero bytes. Empty buckets are omitted.

    A shard can exceed the limit only if all its rows have the same hash, as with a single very
    long document or duplicates of one row. It is then flagged ``oversized``. Rows with a null or
    duplicate ID are split by text hash. Other columns are ignored; empty input yields no shards.
    """
    if limit < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    sizes = docs.select(
        _hash(docs).alias("hash"), document_bytes(docs["text"]).alias("bytes")
    )
    sizes = pending = storage.materialize(sizes, "sizes")
    leaf_buckets = []
    for depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        buckets = write_scratch(
            _split_buckets(pending, depth, limit),
            "buckets",
            unsettled=F.count_if(~F.col("settled")),
        )
        leaf_buckets.append(buckets.rows.filter("settled"))
        if not buckets.counts["unsettled"]:
            break
        oversized = buckets.rows.filter(~F.col("settled")).select("prefix")
        prefixed_sizes = sizes.withColumn(
            "prefix", _hash_prefix("hash", F.lit(depth + _BITS_PER_PASS))
        )
        pending = lookup_join(prefixed_sizes, oversized, ["prefix"], "left_semi")

    # A sentinel 1 bit preserves the prefix's leading zeros and gives the empty prefix a name too.
    shard_name = F.overlay(
        F.bin(_shift_left(F.lit(1), F.col("depth")) + F.col("prefix")), F.lit("b"), 1
    )
    return reduce(DataFrame.union, leaf_buckets).select(
        shard_name.alias("shard"),
        "depth",
        "prefix",
        "documents",
        "bytes",
        (F.col("bytes") > limit).alias("oversized"),
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each row the directory was built from as a ``document`` struct with its shard.

    The directory is expanded into a lookup table keyed on the leading hash bits, in which a
    shallow bucket spans several slots. There are about as many slots as shards; the rare deeper
    buckets share a slot and are distinguished by their full prefix.
    """
    index_bits = directory.count().bit_length()
    depth = F.col("depth")
    prefix = F.col("prefix")
    min_hash = _shift_left(prefix, _HASH_BITS - depth)
    max_hash = _shift_left(prefix + 1, _HASH_BITS - depth) - 1
    slots = F.sequence(
        *(_hash_prefix(bound, F.lit(index_bits)) for bound in (min_hash, max_hash))
    )
    index = directory.select(F.explode(slots).alias("slot"), "shard", "depth", "prefix")

    hashed = docs.select(F.struct("*").alias("document"), _hash(docs).alias("hash"))
    with_slot = hashed.withColumn("slot", _hash_prefix("hash", F.lit(index_bits)))
    matched = lookup_join(with_slot, index, ["slot"]).filter(
        _hash_prefix("hash", depth) == prefix
    )
    return matched.select("shard", "depth", "prefix", "document")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> ShardedCorpus:
    """Write all rows and columns to one Parquet file per shard under a new ``path``.

    Rows within a shard are sorted by hash, which gives a deterministic pseudorandom order. The
    shard directory is written last, so its presence marks the corpus as complete.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, limit)
    partition_col = _partition_column_name(docs.columns)
    # Give each partition an equal hash range. Hash partitioning by shard name would collide shards.
    num_partitions = get_shuffle_partitions(spark)
    partition_id = F.floor(F.col("prefix") / F.pow(2, "depth") * num_partitions).cast(
        "int"
    )
    repartitioned = assign_shards(docs, directory).repartitionById(
        num_partitions, partition_id
    )
    flattened = repartitioned.select(F.col("shard").alias(partition_col), "document.*")
    ordered = flattened.sortWithinPartitions(partition_col, _hash(flattened))
    ordered.write.partitionBy(partition_col).parquet(
        storage.join(path, _SHARDS), compression="zstd"
    )
    directory.write.parquet(storage.join(path, _DIRECTORY))

    stored = spark.read.schema(flattened.schema).parquet(storage.join(path, _SHARDS))
    document = F.struct("*").dropFields(partition_col).alias("document")
    rows = stored.select(F.col(partition_col).alias("shard"), document)
    return ShardedCorpus(read_directory(spark, path), rows)


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard directory of a corpus written by ``write_shards``."""
    return spark.read.parquet(storage.join(path, _DIRECTORY))


def document_bytes(text: Column) -> Column:
    """Return the number of bytes a document counts towards the shard size limit."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _split_buckets(sizes: DataFrame, min_depth: int, limit: int) -> DataFrame:
    """Run one pass of splits on the buckets at ``min_depth``, flagging leaves as ``settled``."""
    max_depth = min_depth + _BITS_PER_PASS
    cells = sizes.groupBy(_hash_prefix("hash", F.lit(max_depth)).alias("cell")).agg(
        count_rows().alias("documents"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    # A bucket has a fixed number of cells, so the rest of the pass needs no further shuffle.
    by_root = cells.withColumn(
        "root", _hash_prefix("low", F.lit(min_depth))
    ).repartition("root")
    levels = by_root.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    levels = levels.withColumn("prefix", _hash_prefix("low", F.col("depth")))
    bucket_window = Window.partitionBy("root", "depth", "prefix")
    has_single_hash = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    flagged = levels.withColumn(
        "settled", (F.sum("bytes").over(bucket_window) <= limit) | has_single_hash
    )
    target_depth = F.min(F.when(F.col("settled"), F.col("depth")).otherwise(max_depth))
    assigned = flagged.withColumn(
        "home", target_depth.over(Window.partitionBy("root", "cell"))
    )
    buckets = assigned.filter("depth = home").groupBy(
        "root", "depth", "prefix", "settled"
    )
    return buckets.agg(
        F.sum("documents").alias("documents"), F.sum("bytes").alias("bytes")
    )


def _hash(docs: DataFrame) -> Column:
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    id_hash = F.xxhash64(F.coalesce(docs["doc_id"].cast("long"), text_hash))
    high_bits = F.shiftleft(F.shiftrightunsigned(id_hash, 64 - _ID_BITS), _TEXT_BITS)
    return high_bits + F.shiftrightunsigned(text_hash, 64 - _TEXT_BITS)


def _hash_prefix(hash_col: Column | str, bits: Column) -> Column:
    return F.call_function("shiftright", hash_col, _HASH_BITS - bits)


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), bits)


def _partition_column_name(existing_columns: list[str]) -> str:
    """Return ``shard``, appending underscores as needed to avoid an existing column name."""
    name = "shard"
    while name in map(str.lower, existing_columns):
        name += "_"
    return name
