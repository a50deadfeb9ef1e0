"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no work.
2. Build an inverted index of sketch values and apply prefix filtering. Two sketches with enough
   overlap must share one of the rarest few values of each, so a node is kept only in those
   posting lists. Most nodes are pruned entirely.
3. Compare nodes that share posting lists in bounded-size blocks within tasks. Each task returns
   a spanning forest instead of all pairs, so this pass is linear regardless of cluster size.
4. If a posting list still has nodes that are neither connected nor compared, compare their blocks
   in a second pass. No list is truncated, and blocks of the same cluster are never paired.

Only near misses of a very large cluster need superlinear work, since each of their blocks must
be compared with every block of the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.llm.bottom_k import Similarity
from firmroll.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    exclude_documents,
)
from firmroll.llm.words import slice_batches
from firmroll.operators import sieve
from firmroll.operators.graph import compute_component_labels
from firmroll.operators.skew import lookup_join, salted_join
from firmroll.session import get_shuffle_partitions
from firmroll.sources.parquet import write_scratch
from firmroll.sources.storage import materialize

# Target number of documents per block. Documents are weighted by length, one unit per
# ``_SHINGLES_PER_WEIGHT`` shingles, so blocks of long documents hold fewer.
BLOCK_DOCUMENTS = 512
_SHINGLES_PER_WEIGHT = 1024

# Blocks with the same blocking key (``family``) form a tree. One in ``_BRIDGE_EVERY`` nodes is
# replicated to its parent block, which connects a cluster that spans several blocks.
_BRIDGE_EVERY, _TREE_WIDTH = 8, 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Similar documents are grouped into connected components. ``component_id`` is the smallest id
    in the component, and ``kept`` marks the canonical document with that id.

    Null, empty or blank text has no shingles and matches nothing. Duplicate rows get the same
    result. Null ids sort last, and ties on id are broken by text hash. Other columns are ignored,
    and empty input yields no rows.
    """
    sketches = materialize(
        _compute_sketches(select_keyed_texts(docs), similarity), "sketches"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(_min_document_key().alias("key"), F.first("sketch").alias("sketch"))
    )
    # Materialize the generated ids before use so that a task retry cannot change them.
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    indexed_nodes = _select_rarest_posting_lists(nodes, similarity).join(
        nodes.select("node", "key"), "node"
    )
    candidates = _attach_candidate_texts(
        materialize(indexed_nodes, "listed"), docs, similarity
    )
    labels = _compare_within_blocks(candidates, similarity, block_documents)
    labels = _compare_across_blocks(candidates, labels, similarity, block_documents)

    linked_nodes = materialize(
        nodes.select("node", "digest", "key").join(labels, "node"), "linked"
    )
    canonical_keys = linked_nodes.groupBy("component").agg(
        _min_document_key().alias("first")
    )
    linked_digests = salted_join(linked_nodes, canonical_keys, ["component"]).select(
        "digest", "first"
    )
    canonical_by_digest = nodes.join(linked_digests, "digest", "left").select(
        "digest", F.coalesce("first", "key").alias("first")
    )
    clustered_docs = salted_join(
        sketches.drop("sketch"), canonical_by_digest, ["digest"], "left"
    )
    canonical_key = F.coalesce("first", "key")
    return clustered_docs.select(
        "key",
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, with the input columns.

    If a canonical document has several rows, keep the one that sorts first when cast to a string.
    """
    key_counts = find_near_duplicates(docs, similarity).groupBy("key", "kept").count()
    duplicates = write_scratch(
        key_counts.filter("NOT kept OR count > 1"),
        "surplus",
        repeated=F.count_if("kept"),
    )
    unique_docs = exclude_documents(docs, duplicates.rows.select("key"))
    if not duplicates.counts["repeated"]:
        return unique_docs
    repeated_docs = sieve.bloom_semi_join(
        docs, document_key(docs), duplicates.rows.filter("kept").select("key")
    )
    keyed_docs = repeated_docs.select(
        document_key(repeated_docs).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _min_document_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``key``, ``n_shingles``, a 128-bit shingle set ``digest`` and ``sketch`` per text."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = similarity.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(values) for values in sets],
                    "digest": [xxhash.xxh3_128_digest(values) for values in sets],
                    "sketch": _to_list_array(
                        [values[: similarity.sketch_size] for values in sets]
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, n_shingles bigint, digest binary, sketch array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _select_rarest_posting_lists(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Prefix-filter the sketches, returning ``node``, ``lists`` and ``home`` for each candidate.

    A sketch that needs n shared values to match must share one outside its n - 1 most frequent,
    which filters out common passages. ``lists`` holds the values of the remaining posting lists.
    ``home`` is the smallest node id in any of them, so most near duplicates of a text share it.
    """
    postings = nodes.select(
        "node", F.size("sketch").alias("size"), F.explode("sketch").alias("value")
    )
    list_stats = postings.groupBy("value").agg(
        count_rows().alias("length"), F.min("node").alias("head")
    )
    shared_postings = salted_join(
        postings, materialize(list_stats.filter("length > 1"), "lists"), ["value"]
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("length", "value", "head")))
    ranked = shared_postings.groupBy("node", "size").agg(by_frequency.alias("lists"))
    min_overlap = F.ceil(
        F.col("size") * similarity.least_shared() / similarity.sketch_size
    ).cast("int")
    prefix = F.slice("lists", 1, F.size("lists") - min_overlap + 1)
    return ranked.filter(F.size("lists") >= min_overlap).select(
        "node",
        prefix["value"].alias("lists"),
        F.array_min(prefix["head"]).alias("home"),
    )


def _attach_candidate_texts(
    nodes: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``text`` and ``weight``, and prune nodes with too many shingles found in no other node.

    Such nodes cannot reach the similarity threshold. They are mostly short texts containing a
    common passage, and a single posting list can hold very many of them.
    """
    prefiltered = sieve.bloom_filter_candidates(
        docs, document_key(docs), nodes.select("key")
    )
    texts = materialize(
        select_keyed_texts(prefiltered).dropDuplicates(["key"]).join(nodes, "key"),
        "texts",
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _to_list_array(similarity.shingle_sets(batch["text"]))
            yield pa.record_batch({"node": batch["node"], "shingles": sets})

    sets = texts.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )
    postings = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count_rows().alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_stats.filter("holders = 1").groupBy("node", "size").count()
    )
    scaled_limit = F.col("size").cast("long") * (100 - similarity.percent)
    pruned_nodes = unshared_counts.filter(F.col("count") * 100 > scaled_limit)
    # A word plus its trailing space takes at least two bytes, and typically six.
    weight = F.ceil(F.octet_length("text") / (6 * _SHINGLES_PER_WEIGHT)).alias("weight")
    candidates = texts.join(pruned_nodes, "node", "left_anti").select(
        "node", "lists", "home", "text", weight
    )
    return materialize(candidates, "candidates")


def _assign_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Add ``chunk`` by hashing each ``family`` into as many blocks as its total weight requires."""
    n_chunks = F.ceil(F.sum("weight") / block_documents).alias("chunks")
    oversized_groups = members.groupBy("family").agg(n_chunks).filter("chunks > 1")
    chunk = F.coalesce(F.pmod(F.xxhash64("node"), "chunks"), F.lit(0))
    return lookup_join(members, oversized_groups, ["family"], "left").withColumn(
        "chunk", chunk
    )


def _compare_within_blocks(
    candidates: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    """Compare nodes with the same ``home`` block by block; return ``node`` and ``component``."""
    blocks = _assign_blocks(
        candidates.withColumn("family", F.col("home")), block_documents
    )
    chunk = F.col("chunk")
    is_bridge = (chunk > 0) & (F.pmod(F.hash("node"), F.lit(_BRIDGE_EVERY)) == 0)
    chunk_and_parent = F.array(chunk, F.floor((chunk - 1) / _TREE_WIDTH))
    target_chunks = F.when(is_bridge, chunk_and_parent).otherwise(F.array(chunk))
    replicated = blocks.withColumn("visit", F.explode(target_chunks))
    block_texts = replicated.select(
        "family", "visit", F.col("node").alias("label"), "text"
    )
    return compute_component_labels(
        _find_similarity_edges(block_texts, ["family", "visit"], similarity)
    ).rows


def _compare_across_blocks(
    candidates: DataFrame,
    labels: DataFrame,
    similarity: Similarity,
    block_documents: int,
) -> DataFrame:
    """Compare blocks in unresolved posting lists and return the final ``node`` and ``component``.

    Each large component gets dedicated blocks, identified by the ``core`` column.
    """
    labelled = candidates.drop("text").join(labels, "node", "left")
    members = labelled.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )
    members = materialize(members, "members")
    component_weights = members.groupBy("label").agg(F.sum("weight").alias("total"))
    large_components = component_weights.filter(
        F.col("total") * 4 > block_documents
    ).select("label", F.struct("total", "label").alias("core"))
    with_core = lookup_join(members, large_components, ["label"], "left")
    # Node ids are non-negative, so a component's negative key cannot collide with a ``home``.
    blocking_key = F.coalesce(-1 - F.col("core.label"), "home")
    blocks = _assign_blocks(
        with_core.withColumn("family", blocking_key), block_documents
    )
    assignments = blocks.withColumn("block", F.struct("family", "chunk"))
    split_flags = members.groupBy("home").agg(
        (F.sum("weight") > block_documents).alias("was_cut")
    )
    assignments = materialize(
        lookup_join(assignments, split_flags.filter("was_cut"), ["home"], "left"),
        "placed",
    )

    pairs = write_scratch(_open_block_pairs(assignments), "pairs")
    if not pairs.row_count:
        return labels
    pair_blocks = F.explode(F.array_distinct(F.array("one", "other")))
    texts = assignments.select("node", "block", "label").join(
        candidates.select("node", "text"), "node"
    )
    pair_texts = salted_join(
        pairs.rows.withColumn("block", pair_blocks), texts, ["block"]
    )
    new_edges = _find_similarity_edges(
        pair_texts.select("one", "other", "label", "text"), ["one", "other"], similarity
    )
    return compute_component_labels(labels.union(new_edges)).rows


def _open_block_pairs(placed: DataFrame) -> DataFrame:
    """Return the block pairs (``one``, ``other``) that share an unresolved posting list.

    A list is resolved if its nodes all belong to one component, or to one ``home`` that was
    compared as a single block. Its largest ``core`` is excluded from the probe side of the join,
    so a very large cluster is never paired with itself.
    """
    postings = placed.withColumn("value", F.explode("lists"))
    may_span_blocks = (F.min("home") != F.max("home")) | F.bool_or(
        F.col("was_cut").isNotNull()
    )
    list_status = postings.groupBy("value").agg(
        ((F.min("label") != F.max("label")) & may_span_blocks).alias("open"),
        F.max("core").alias("largest"),
    )
    pending_blocks = (
        postings.select("value", "block", "core")
        .distinct()
        .join(list_status.filter("open"), "value")
    )
    pending_blocks = materialize(pending_blocks, "present")
    probes = pending_blocks.filter(
        F.col("core").isNull() | (F.col("core") != F.col("largest"))
    )
    probes = probes.select(
        "value", F.col("block").alias("seeker"), F.col("core").alias("own")
    )
    needs_comparison = F.coalesce(F.col("own") != F.col("core"), F.lit(True))
    pairs = probes.join(pending_blocks, "value").filter(needs_comparison)
    return pairs.select(
        F.least("seeker", "block").alias("one"),
        F.greatest("seeker", "block").alias("other"),
    ).distinct()


def _find_similarity_edges(
    texts: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Group by ``keys`` and return edges connecting the labels of similar texts in each group."""

    def compare_group(group: pa.Table) -> pa.Table:
        edges = similarity.links(
            group["text"].combine_chunks(), group["label"].to_numpy()
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    # Comparison costs far more per byte than Spark assumes when it coalesces small partitions.
    repartitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(
        compare_group, "a bigint, b bigint"
    )
