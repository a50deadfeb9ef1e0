"""Bin-pack documents into training sequences, subject to source and cluster constraints.

Best-fit decreasing needs little padding and splits only documents that exceed the sequence length
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). This implementation also
limits each sequence to one chunk per duplicate cluster, since duplicates would teach a model to
copy, and caps the number of chunks per source.
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.token_counts import count_tokens
from firmroll.session import get_shuffle_partitions
from firmroll.sources.parquet import write_scratch

SEQUENCE_LENGTH = 2048
MAX_PIECES_PER_SOURCE = 1

# Chunks are hash-partitioned into pools of about this size, and each pool is packed independently.
# This distributes large sources and clusters evenly and bounds per-task memory and search cost.
PIECES_PER_POOL = 4096

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "piece", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_tokens")


def pack_documents(
    docs_df: DataFrame,
    vocab: Sequence[bytes],
    capacity: int = SEQUENCE_LENGTH,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
) -> DataFrame:
    """Count each document's tokens using ``vocab``, then pack them with ``pack_sequences``.

    Requires a ``source`` column. Each count includes one end-of-document token, so null or empty
    text occupies one position. Documents with identical text form a duplicate cluster.
    """
    cluster_col = F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster")
    token_counts_df = count_tokens(
        docs_df, vocab, carry=("doc_id", "source", cluster_col)
    )
    return pack_sequences(
        token_counts_df.withColumn("n_tokens", F.col("n_tokens") + 1),
        capacity,
        max_per_source,
    )


def pack_sequences(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack documents into sequences, assigning every token exactly once.

    ``docs_df`` is deduplicated on ``doc_id``, ``source``, ``cluster`` and ``n_tokens``; other
    columns are ignored. Each document is split into chunks of ``capacity`` tokens plus any
    remainder. A sequence holds at most one chunk per cluster and ``max_per_source`` per source.

    Returns one row per chunk: the document's columns, the chunk's index (``piece``) and
    ``token_start`` within the document, its own ``n_tokens``, its ``sequence_id``, its ``offset``
    in that sequence, and the sequence's total token count (``sequence_tokens``).

    A null source or cluster is exempt from its constraint, and null IDs are packed normally.
    Documents with a null or non-positive length are dropped, and empty input yields empty output.
    Ties are broken by lowest ID and earliest sequence, so the result does not depend on row order
    or partitioning.
    """
    if min(capacity, max_per_source, pool_pieces) < 1:
        raise ValueError(
            "The capacity, the quota of a source and the pool must be positive."
        )
    doc_length = F.col("n_tokens").cast("long")
    deduplicated_df = (
        docs_df.select("doc_id", "source", "cluster", "n_tokens")
        .filter(doc_length > 0)
        .distinct()
    )
    chunk_starts = F.posexplode(F.sequence(F.lit(0), doc_length - 1, F.lit(capacity)))
    exploded_df = deduplicated_df.select(
        "*", chunk_starts.alias("piece", "token_start")
    )
    chunks_df = exploded_df.withColumn(
        "n_tokens", F.least(doc_length - F.col("token_start"), F.lit(capacity))
    )
    materialized = write_scratch(chunks_df.select(*_PIECE_COLUMNS), "pieces")

    num_pools = max(1, -(-materialized.row_count // pool_pieces))
    pooled_df = materialized.rows.withColumn(
        "pool", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(num_pools))
    )
    placement_cols = {name: F.lit(None).cast("long") for name in _PLACEMENT_COLUMNS}

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        return _pack_pool(
            key[0].as_py(), pool.drop_columns("pool"), capacity, max_per_source
        )

    # Repartition explicitly, or Spark would coalesce these narrow rows into very few tasks.
    repartitioned_df = pooled_df.repartition(
        min(num_pools, get_shuffle_partitions(docs_df.sparkSession)), "pool"
    )
    return repartitioned_df.groupBy("pool").applyInArrow(
        pack_pool, materialized.rows.withColumns(placement_cols).schema
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Pack items in order using constrained best fit and return each item's (bin ID, offset).

    Open bins are sorted by remaining capacity. Each bin has one bitmask for the sources that have
    reached their limit and another for the clusters it contains. The search starts at the first
    bin with enough space and scans forward until neither bitmask conflicts with the item.
    """
    open_bins: list[tuple[int, int]] = []
    full_source_masks = []
    cluster_masks = []
    bin_sources = []
    placements = []
    for size, source_bit, cluster_bit in zip(
        sizes, _assign_bitmasks(sources), _assign_bitmasks(clusters)
    ):
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_id = open_bins[index]
            if not (
                full_source_masks[bin_id] & source_bit
                or cluster_masks[bin_id] & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            remaining, bin_id = capacity, len(bin_sources)
            full_source_masks.append(0)
            cluster_masks.append(0)
            bin_sources.append([])
        placements.append((bin_id, capacity - remaining))
        cluster_masks[bin_id] |= cluster_bit
        bin_sources[bin_id].append(source_bit)
        if bin_sources[bin_id].count(source_bit) == max_per_source:
            full_source_masks[bin_id] |= source_bit
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return placements


def _assign_bitmasks(values: Sequence[Hashable]) -> list[int]:
    """Map each distinct value to a unique bit to avoid false conflicts; nulls map to 0."""
    mask_by_value = {
        value: 1 << index for index, value in enumerate(dict.fromkeys(values))
    }
    return [0 if value is None else mask_by_value[value] for value in values]


def _pack_pool(
    pool_id: int, pool: pa.Table, capacity: int, max_per_source: int
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    sizes, sources, clusters = (
        pool[name].to_pylist() for name in ("n_tokens", "source", "cluster")
    )
    bin_ids, offsets = np.array(
        pack_best_fit(sizes, sources, clusters, capacity, max_per_source)
    ).T
    sequence_tokens = np.bincount(bin_ids, weights=sizes).astype(np.int64)[bin_ids]
    for name, values in zip(
        _PLACEMENT_COLUMNS, (pool_id << 32 | bin_ids, offsets, sequence_tokens)
    ):
        pool = pool.append_column(name, pa.array(values))
    return pool
