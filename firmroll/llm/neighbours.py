"""Nearest neighbours by greedy search in a neighbour graph, with the recall measured.

All queries walk the graph together. Each keeps a beam of the nearest nodes that it has found; in
a hop it follows the links of those that are new, and is sent to the blocks where the linked
vectors lie. Neither the graph nor the queries are broadcast.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.evaluation import constant
from firmroll.llm.nn_descent import (
    DEGREE,
    NeighbourGraph,
    as_matrix,
    block_of,
    usable_vectors,
)
from firmroll.operators.skew import HotKeys
from firmroll.sources.parquet import write_scratch

log = logging.getLogger(__name__)

BEAM = 256
LEAST_RECALL = 0.93

# Recall is measured on so many queries, against all vectors. While it is too low the search is
# repeated with a wider beam, up to what one task can hold for a query.
_MEASURED_QUERIES = 100
_WIDENING, _WIDEST_BEAM = 3, 20_000

# A walk sets out from about so many random nodes, and from the query's own if the graph has it.
# Each query draws its own, since fixed ones would be visited by all of them.
_ENTRY_NODES = 32

# A block that can expect more visitors than this in a hop receives them in several lanes.
VISITORS_PER_LANE = 20_000

# A walk ends when the best of its beam, one in so many, has nothing new.
_SETTLED_SHARE = 24

_FOUND = pa.list_(pa.struct([("distance", pa.float64()), ("node", pa.int64())]))
_FOUND_TYPE = "array<struct<distance: double, node: bigint>>"


@dataclass(frozen=True)
class Neighbours:
    """``rows`` of ``query_id``, ``rank``, ``vec_id`` and ``score``, and their ``recall``."""

    rows: DataFrame
    recall: float
    beam: int


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 10,
    beam: int = BEAM,
    least_recall: float = LEAST_RECALL,
) -> Neighbours:
    """The ``count`` nearest rows found for each of ``queries`` (``vec_id``, ``embedding``).

    ``score`` is the Euclidean distance in double precision, and ties go to the smaller id. A
    query is not its own neighbour, but other rows with its vector are; if there are fewer rows
    than ``count``, it gets them all. Queries need not be in the graph. Those that could not be in
    it are left out, and repeats of a query are one. No queries or no vectors give no rows.
    """
    usable = usable_vectors(queries).filter(F.size("vector") == graph.dimensions)
    asked = write_scratch(usable.dropDuplicates(["vec_id", "node"]), "queries")
    probes = asked.rows.select(F.col("node").alias("probe"), "vector").dropDuplicates(
        ["probe"]
    )
    wanted, beam = count + 1, max(beam, count + 1)
    sample = probes.orderBy("probe").limit(_MEASURED_QUERIES).toArrow()
    truth = _true_distances(graph, sample, wanted)
    while True:
        beams = _walk(graph, probes, beam, max(wanted, beam // _SETTLED_SHARE))
        recall = _recall(beams, truth, wanted)
        if (
            recall >= least_recall
            or beam >= graph.size
            or beam * _WIDENING > _WIDEST_BEAM
        ):
            break
        beam *= _WIDENING
    level = logging.INFO if recall >= least_recall else logging.WARNING
    log.log(
        level,
        "A beam of %d has a recall of %.3f on %d queries.",
        beam,
        recall,
        len(truth),
    )

    askers = asked.rows.select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("probe")
    )
    answered = HotKeys(askers, ["probe"], asked.row_count).join(
        askers, _rows(graph, beams, wanted)
    )
    others = F.filter(
        "rows",
        lambda row: (row["vec_id"] != F.col("query_id"))
        | (row["node"] != F.col("probe")),
    )
    ranked = answered.select(
        "query_id", F.posexplode(F.slice(others, 1, count)).alias("at", "row")
    )
    rank = (F.col("at") + 1).alias("rank")
    score = F.col("row.distance").alias("score")
    return Neighbours(
        ranked.select("query_id", rank, "row.vec_id", score), recall, beam
    )


def _walk(
    graph: NeighbourGraph, probes: DataFrame, beam: int, settled: int
) -> DataFrame:
    """``probe`` and the sorted ``found``, once the first ``settled`` of those are all explored."""

    def lot(node: str) -> Column:
        return F.pmod(
            F.xxhash64(node), F.lit(max(graph.size // _ENTRY_NODES, 1))
        ).alias("lot")

    entries = graph.nodes.groupBy(lot("node")).agg(
        F.collect_list("node").alias("entries")
    )
    walks = (
        probes.select("*", lot("probe"))
        .join(entries, "lot")
        .select(
            "probe",
            "vector",
            F.array().cast(_FOUND_TYPE).alias("found"),
            F.array_union(F.array("probe"), "entries").alias("frontier"),
        )
    )
    ended = []
    while True:
        steps = F.sum(F.array_size("frontier"))
        stored = write_scratch(walks, "walks", going=F.count("frontier"), steps=steps)
        ended.append(stored.rows.filter("frontier IS NULL").select("probe", "found"))
        if not stored.counts["steps"]:
            return reduce(DataFrame.union, ended)
        going = stored.rows.filter("frontier IS NOT NULL")
        requests = _linked_nodes(graph, going, stored.counts["steps"])
        visitors = min(
            stored.counts["going"], stored.counts["steps"] * 2 * DEGREE / graph.blocks
        )
        offers = _measure(
            graph, requests, beam, lanes=ceil(visitors / VISITORS_PER_LANE)
        )
        before = going.select(
            "probe", "vector", "found", F.col("found.node").alias("before")
        )
        merged = (
            before.unionByName(offers, allowMissingColumns=True)
            .groupBy("probe")
            .agg(
                F.first("vector", ignorenulls=True).alias("vector"),
                F.slice(
                    F.sort_array(F.flatten(F.collect_list("found"))), 1, beam
                ).alias("found"),
                F.first("before", ignorenulls=True).alias("before"),
            )
        )
        improved = (
            F.size(F.array_except(F.slice("found.node", 1, settled), "before")) > 0
        )
        frontier = F.when(improved, F.array_except("found.node", "before"))
        walks = merged.select("probe", "vector", "found", frontier.alias("frontier"))


def _linked_nodes(
    graph: NeighbourGraph, walks: DataFrame, step_count: int
) -> DataFrame:
    """Each walk with the nodes that its frontier links to and its beam lacks, as ``wanted``."""
    steps = walks.select("probe", F.explode("frontier").alias("node"))
    links = graph.nodes.select(
        "node", F.array_append("links", F.col("node")).alias("links")
    )
    followed = (
        HotKeys(steps, ["node"], step_count).join(steps, links).select("probe", "links")
    )
    both = walks.drop("frontier").unionByName(followed, allowMissingColumns=True)
    found = F.first("found", ignorenulls=True)
    return both.groupBy("probe").agg(
        F.first("vector", ignorenulls=True).alias("vector"),
        found["distance"].alias("distances"),
        F.array_except(F.flatten(F.collect_list("links")), found["node"]).alias(
            "wanted"
        ),
    )


def _measure(
    graph: NeighbourGraph, requests: DataFrame, beam: int, lanes: int
) -> DataFrame:
    """``probe`` and ``found``: from each block, the wanted nodes that would enter the beam."""
    blocks = graph.blocks

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, wanted in enumerate(batch["wanted"]):
                nodes = wanted.values.to_numpy()
                nodes = nodes[np.argsort(nodes % blocks)]
                homes, starts = np.unique(nodes % blocks, return_index=True)
                parts = pa.ListArray.from_arrays(np.append(starts, len(nodes)), nodes)
                copies = batch.drop_columns("wanted").take(np.full(len(homes), row))
                yield copies.append_column("wanted", parts).append_column(
                    "block", pa.array(homes)
                )

    def measure(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        residents, found = residents.sort_by("node"), []
        nodes = residents["node"].to_numpy()
        vectors = as_matrix(residents["vector"])
        for vector, wanted, bound in zip(
            visitors["vector"], visitors["wanted"], visitors["bound"]
        ):
            places = np.searchsorted(nodes, wanted.values.to_numpy())
            distances = _distances(vectors[places], vector.values.to_numpy())
            near = distances <= bound.as_py()
            found.append(_nearest(nodes[places[near]], distances[near], beam))
        return pa.table(
            {"probe": visitors["probe"], "found": pa.chunked_array(found, _FOUND)}
        )

    bound = F.coalesce(F.get("distances", beam - 1), F.lit(float("inf"))).alias("bound")
    lane = F.pmod(F.hash("probe"), F.lit(lanes)).alias("lane")
    bounded = requests.select("probe", "vector", bound, lane, "wanted")
    routed = bounded.mapInArrow(
        route, bounded.select("*", block_of("probe", blocks)).schema
    )
    every_lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    stored = graph.nodes.select("node", "vector", block_of("node", blocks), every_lane)
    meetings = routed.groupBy("block", "lane").cogroup(stored.groupBy("block", "lane"))
    return meetings.applyInArrow(measure, f"probe bigint, found {_FOUND_TYPE}")


def _rows(graph: NeighbourGraph, beams: DataFrame, wanted: int) -> DataFrame:
    """``probe`` and the nearest ``rows``. Only a node's first few members can be among them."""
    rank = F.dense_rank().over(Window.partitionBy("node").orderBy("vec_id"))
    ranked = graph.members.select("node", "vec_id", rank.alias("rank"))
    firsts = ranked.filter(F.col("rank") <= wanted).distinct()
    limit = F.coalesce(F.get("found.distance", wanted - 1), F.lit(float("inf")))
    within = F.filter("found", lambda each: each["distance"] <= limit)
    near = beams.select("probe", F.inline(within))
    ordered = F.sort_array(F.collect_list(F.struct("distance", "vec_id", "node")))
    return (
        near.join(firsts, "node")
        .groupBy("probe")
        .agg(F.slice(ordered, 1, wanted).alias("rows"))
    )


def _true_distances(
    graph: NeighbourGraph, sample: pa.Table, wanted: int
) -> dict[int, list[float]]:
    """By brute force, the distances from each probe of a small sample to its nearest nodes."""
    if not sample.num_rows:
        return {}
    probes = sample["probe"].to_numpy()
    points = as_matrix(sample["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            nearest = np.array(
                [np.sort(_distances(vectors, point))[:wanted] for point in points]
            )
            yield pa.record_batch(
                {"probe": probes.repeat(nearest.shape[1]), "distance": nearest.ravel()}
            )

    measured = graph.nodes.select("vector").mapInArrow(
        scan, "probe bigint, distance double"
    )
    rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance"))
    nearest = measured.withColumn("rank", rank).filter(F.col("rank") <= wanted)
    return dict(nearest.groupBy("probe").agg(F.collect_list("distance")).collect())


def _recall(beams: DataFrame, truth: dict[int, list[float]], wanted: int) -> float:
    """The share of the sample's true neighbours that was found, not counting a query's own node."""
    sampled = beams.filter(
        F.array_contains(constant(list(truth), "array<bigint>"), F.col("probe"))
    )
    found = sampled.select("probe", F.slice("found.distance", 1, wanted)).collect()
    hits = sum(
        0 < each <= max(truth[probe])
        for probe, distances in found
        for each in distances
    )
    expected = sum(each > 0 for distances in truth.values() for each in distances)
    return hits / expected if expected else 1.0


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(np.subtract(vectors, point, dtype=np.float64)).sum(axis=1))


def _nearest(nodes: np.ndarray, distances: np.ndarray, count: int) -> pa.ListArray:
    """One value of the type ``_FOUND``."""
    best = np.lexsort((nodes, distances))[:count]
    entries = pa.StructArray.from_arrays(
        [distances[best], nodes[best]], ["distance", "node"]
    )
    return pa.ListArray.from_arrays([0, len(best)], entries)
