"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour, so each iteration joins the graph to its
reverse to get every node's neighbourhood, joins in the members' vectors, and compares them
pairwise to generate candidates. Nodes are processed in blocks, so a vector is shuffled once per
block that needs it rather than once per pair. Every iteration is materialized.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.sources.parquet import write_scratch
from firmroll.sources.storage import materialize

DEGREE = 32

# Number of nearest candidates selected for each member of a neighbourhood.
_PROPOSALS_PER_NODE = 2

# Initial neighbours come from two random groups of this size. A few are retained as long-range
# links, along with a ring through each group, so that a search can move between clusters.
_GROUP_SIZE, _FIRST_LINKS = 96, 3

# Target number of vector components (nodes times dimensions) owned by each block.
_BLOCK_COMPONENTS, _LEAST_BLOCKS = 1 << 19, 8

_NEIGHBOURHOOD_BATCH_SIZE = 64

_NEIGHBOUR_LISTS_SCHEMA = (
    "node bigint, neighbours array<bigint>, distances array<double>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` (``node``, ``vector``, ``links``) for distinct vectors, and their ``members``."""

    nodes: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    blocks: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``node`` (the vector's hash) for each valid row."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    node = F.xxhash64(vector.cast("array<double>")).alias("node")
    return valid_rows.select(F.col("vec_id").cast("long"), vector.alias("vector"), node)


def build_graph(
    embeddings: DataFrame, degree: int = DEGREE, iterations: int | None = None
) -> NeighbourGraph:
    """Link each distinct ``embedding`` to about ``degree`` neighbours and as many reverse ones.

    To avoid hot keys, identical vectors share one node and a hub keeps only its nearest reverse
    neighbours. By default, the number of iterations grows logarithmically with the graph size.

    Rows are dropped if ``vec_id`` is null, or if the vector is null, zero, non-finite or not of
    the most common length. Duplicate rows count once. Other columns are ignored.
    """
    valid_vectors = materialize(select_valid_vectors(embeddings), "vectors")
    dimensions = valid_vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    members = valid_vectors.filter(F.size("vector") == dimensions)
    distinct = write_scratch(
        members.select("node", "vector").dropDuplicates(["node"]), "nodes"
    )
    points, size = distinct.rows, distinct.row_count
    num_blocks = max(_LEAST_BLOCKS, -(-size * dimensions // _BLOCK_COMPONENTS))

    num_groups = -(-size // _GROUP_SIZE) or 1
    group_ids = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_groups)) * 2 + seed
        for seed in (0, 1)
    )
    assignments = points.select(
        F.col("node").alias("member"), F.explode(F.array(*group_ids)).alias("node")
    )
    random_groups = assignments.groupBy("node").agg(
        F.collect_list("member").alias("links")
    )
    unlinked = points.withColumn("neighbours", F.array().cast("array<bigint>"))
    unlinked = unlinked.withColumn("distances", F.array().cast("array<double>"))
    graph = initial_graph = _refine_graph(
        unlinked, random_groups, degree // 2 + 1, degree, num_blocks
    )
    for _ in range(round(log(size + 1, DEGREE)) if iterations is None else iterations):
        neighbourhoods = materialize(
            _add_bidirectional_edges(graph, degree).select("node", "links"), "links"
        )
        graph = _refine_graph(
            graph, neighbourhoods, _PROPOSALS_PER_NODE, degree, num_blocks
        )

    rings = random_groups.select(F.sort_array("links").alias("ring"))
    rotated = F.array_append(F.slice("ring", 2, F.size("ring")), F.get("ring", 0))
    ring_edges = rings.select(F.inline(F.arrays_zip("ring", rotated))).toDF(
        "node", "far"
    )
    initial_edges = initial_graph.select(
        "node", F.explode(F.slice("neighbours", 1, _FIRST_LINKS))
    )
    long_range_links = (
        ring_edges.union(initial_edges)
        .groupBy("node")
        .agg(F.collect_list("far").alias("far"))
    )
    linked = _add_bidirectional_edges(graph, degree).join(long_range_links, "node")
    nodes = linked.select(
        "node", "vector", F.array_union("links", "far").alias("links")
    )
    return NeighbourGraph(
        materialize(nodes, "graph"), members, size, dimensions, num_blocks
    )


def block_id(node: Column | str, num_blocks: int) -> Column:
    """Return a node's block id. The result matches NumPy's ``%`` operator."""
    return F.pmod(node, F.lit(num_blocks)).cast("long").alias("block")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _add_bidirectional_edges(graph: DataFrame, degree: int) -> DataFrame:
    """Add ``links``, the union of a node's neighbours and its nearest reverse neighbours."""
    edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "distances")))
    reverse_edges = edges.toDF("admirer", "node", "distance")
    # Spark applies this rank limit within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy("distance", "admirer")
    )
    nearest = reverse_edges.withColumn("rank", rank).filter(F.col("rank") <= degree)
    reverse_neighbours = nearest.groupBy("node").agg(
        F.collect_list("admirer").alias("admirers")
    )
    links = F.array_union("neighbours", F.coalesce("admirers", F.array()))
    return graph.join(reverse_neighbours, "node", "left").withColumn("links", links)


def _refine_graph(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    num_candidates: int,
    degree: int,
    num_blocks: int,
) -> DataFrame:
    """Update the neighbour lists by comparing the ``links`` of each neighbourhood pairwise."""
    block_links = neighbourhoods.select(
        block_id("node", num_blocks), F.sort_array("links").alias("links")
    )
    radius = F.coalesce(F.get("distances", degree - 1), F.lit(float("inf"))).alias(
        "radius"
    )
    member_ids = block_links.select(
        "block", F.explode("links").alias("node")
    ).distinct()
    members = member_ids.join(graph.select("node", "vector", radius), "node")
    members = members.withColumnRenamed("block", "visited")

    def generate_candidates(
        block_neighbourhoods: pa.Table, block_members: pa.Table
    ) -> pa.Table:
        return _local_join(
            block_neighbourhoods["links"],
            block_members.sort_by("node"),
            num_candidates,
            degree,
        )

    def merge_candidates(table: pa.Table) -> pa.Table:
        block_nodes = table.filter(table["vector"].is_valid()).sort_by("node")
        src_indices = np.searchsorted(
            block_nodes["node"].to_numpy(), table["node"].to_numpy()
        )
        src_indices = np.repeat(
            src_indices, pc.list_value_length(table["neighbours"]).to_numpy()
        )
        flattened = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("neighbours", "distances")
        )
        merged = _build_neighbour_lists(
            block_nodes["node"].to_numpy(), src_indices, *flattened, degree
        )
        return merged.append_column("vector", block_nodes["vector"])

    cogrouped = block_links.groupBy("block").cogroup(members.groupBy("visited"))
    candidates = cogrouped.applyInArrow(generate_candidates, _NEIGHBOUR_LISTS_SCHEMA)
    existing = graph.select(*candidates.columns, "vector")
    combined = existing.unionByName(
        candidates.filter(F.size("neighbours") > 0), allowMissingColumns=True
    )
    by_block = combined.select("*", block_id("node", num_blocks)).groupBy("block")
    return materialize(
        by_block.applyInArrow(merge_candidates, combined.schema), "neighbours"
    )


def _local_join(
    neighbourhoods: pa.ChunkedArray, members: pa.Table, num_candidates: int, degree: int
) -> pa.Table:
    """Find each member's nearest candidates within its radius, across all its neighbourhoods."""
    nodes = members["node"].to_numpy()
    sizes = pc.list_value_length(neighbourhoods).to_numpy()
    edges = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes):
        vectors = to_matrix(members["vector"])
        radii = members["radius"].to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        member_indices = np.zeros(valid_mask.shape, np.int64)
        member_indices[valid_mask] = np.searchsorted(
            nodes, pc.list_flatten(neighbourhoods).to_numpy()
        )
        top_k = min(num_candidates, sizes.max())
        for start in range(0, len(member_indices), _NEIGHBOURHOOD_BATCH_SIZE):
            batch, batch_mask = (
                arr[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
                for arr in (member_indices, valid_mask)
            )
            pairwise_distances = _squared_distances(vectors[batch], batch_mask)
            nearest = np.argpartition(pairwise_distances, top_k - 1, axis=2)[
                :, :, :top_k
            ]
            distances = np.take_along_axis(pairwise_distances, nearest, 2)
            in_radius = distances < radii[batch][:, :, None]
            rows, cols, _ = np.nonzero(in_radius)
            edges.append(
                (
                    batch[rows, cols],
                    nodes[batch[rows, nearest[in_radius]]],
                    distances[in_radius],
                )
            )
    return _build_neighbour_lists(nodes, *map(np.concatenate, zip(*edges)), degree)


def _squared_distances(vectors: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances per neighbourhood; self-pairs and padding are infinite."""
    # Centre on one member so that distances between nearly equal vectors are not lost to rounding.
    centred = np.subtract(vectors, vectors[:, :1], dtype=np.float64)
    distances = centred @ centred.transpose(0, 2, 1)
    diagonal = np.arange(valid_mask.shape[1])
    squared_norms = np.where(valid_mask, distances[:, diagonal, diagonal], np.inf)
    distances *= -2
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None, :]
    distances[:, diagonal, diagonal] = np.inf
    return distances


def _build_neighbour_lists(
    nodes: np.ndarray,
    src_indices: np.ndarray,
    dst_nodes: np.ndarray,
    distances: np.ndarray,
    degree: int,
) -> pa.Table:
    """List each node's nearest distinct ``dst_nodes``. ``src_indices`` index into ``nodes``."""
    distinct, codes = np.unique(dst_nodes, return_inverse=True)
    by_distance = np.argsort(distances)
    first_indices = np.unique(
        (src_indices * len(distinct) + codes)[by_distance], return_index=True
    )[1]
    selected = by_distance[first_indices]
    selected = selected[np.lexsort((distances[selected], src_indices[selected]))]
    counts = np.bincount(src_indices[selected], minlength=len(nodes))
    selected = selected[
        np.arange(len(selected)) - np.repeat(np.cumsum(counts) - counts, counts)
        < degree
    ]
    offsets = np.append(0, np.cumsum(np.minimum(counts, degree)))
    lists = (
        pa.ListArray.from_arrays(offsets, values[selected])
        for values in (dst_nodes, distances)
    )
    return pa.table([nodes, *lists], ["node", "neighbours", "distances"])
