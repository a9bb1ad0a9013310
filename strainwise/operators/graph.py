"""Graph algorithms on a table of edges (``a``, ``b``).

Mutation chains are long, so one Spark pass per hop would take hundreds of passes. Instead, each
task computes a local solution on bounded chunks of the edges that is valid for any chunking, and
joins and aggregations merge the results. No node, component or hub has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strainwise.kernels.components import label_components
from strainwise.operators.partitioning import Lookup, keep_min_per_key
from strainwise.storage import materialize

CHUNK_EDGES = 250_000
# Number of passes after which co-locating connected edges is worth the shuffle.
PASSES_BEFORE_REPARTITION = 2
UNREACHED = np.iinfo(np.int64).max

# Maps a chunk's input columns to its output columns.
ChunkSolver = Callable[..., list]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by one of its nodes."""
    return _cluster_paths(edges).select("node", get("path", 0).alias("component"))


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest, labelling each tree with its smallest node.

    Edges are ordered by (``distance``, ``a``, ``b``). Each chunk drops edges that close a cycle.
    Until only a forest remains, each node's minimum-weight edge is contracted (a Borůvka step).
    """
    link = struct("distance", "a", "b").alias("link")
    remaining = _drop_local_cycles(edges.select("a", "b", link))
    components = materialize(connected_components(remaining))
    n_edges_needed = components.where("node != component").count()

    selected = []
    while remaining.count() > n_edges_needed:
        min_edges = keep_min_per_key(_symmetrize_edges(remaining), ["a"], ["link"])
        endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        selected.append(materialize(min_edges.select(*endpoints, "link").distinct()))
        n_edges_needed -= selected[-1].count()
        supernodes = Lookup(connected_components(selected[-1]))
        contracted = supernodes.attach(
            supernodes.attach(remaining, "a", "new_a"), "b", "new_b"
        )
        cross_edges = contracted.where("new_a != new_b").select(
            "new_a", "new_b", "link"
        )
        remaining = _drop_local_cycles(cross_edges.toDF("a", "b", "link"))

    forest = reduce(DataFrame.unionByName, selected, remaining).select("link.*")
    tree_ids = Lookup(components.groupBy("component").agg(F.min("node")))
    tree_by_node = Lookup(
        tree_ids.attach(components, "component", "tree").select("node", "tree")
    )
    return tree_by_node.attach(forest, "a", "tree").select("a", "b", "distance", "tree")


def multi_source_shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the minimum (``cost``, ``origin``) for each ``node`` reachable from ``starts``.

    ``starts`` has the same three columns. Edges are undirected, with integer weight ``distance``.
    """
    label = struct("cost", "origin").alias("label")
    labels = starts.select("node", label)
    edges = materialize(_symmetrize_edges(edges))
    for n_passes in count():
        best_labels = Lookup(labels.groupBy("node").agg(F.min("label")))
        if n_passes == PASSES_BEFORE_REPARTITION:
            edges = _partition_by_cluster(edges)
        labelled = best_labels.attach(
            best_labels.attach(edges, "a", "at_a"), "b", "at_b"
        )
        via_a = col("at_a").withField("cost", col("at_a.cost") + col("distance"))
        can_relax = isnotnull("at_a") & (isnull("at_b") | (via_a < col("at_b")))
        if labelled.where(can_relax).isEmpty():
            return best_labels.table.select(col("key").alias("node"), "value.*")
        if n_passes >= PASSES_BEFORE_REPARTITION:
            labelled = labelled.join(
                labelled.where(can_relax).select("block").distinct(), "block"
            )
        columns = ["a", "b", "distance", "at_a", "at_b"]
        labels = _solve_chunks(labelled, columns, _relax_edges, labels.schema).union(
            best_labels.table
        )


def find_dominated_nodes(edges: DataFrame) -> DataFrame:
    """Greedily find the nodes ``b`` that have an incoming edge from a non-dominated node ``a``.

    Edges point from the higher-ranked node to the lower-ranked one, so the graph is acyclic.
    """
    dominated = edges.select(col("b").alias("node")).limit(0)
    for n_passes in count():
        in_degrees = Lookup(edges.groupBy("b").count())
        if in_degrees.n_keys == 0:
            return dominated
        if n_passes == PASSES_BEFORE_REPARTITION:
            edges = _partition_by_cluster(edges)
        with_degree = in_degrees.attach(edges, "a", "above_a")
        found = _solve_chunks(
            with_degree,
            ["a", "b", "above_a"],
            _resolve_local_dominance,
            dominated.schema,
        )
        newly_dominated = Lookup(found.distinct().withColumn("value", lit(True)))
        dominated = dominated.union(newly_dominated.table.select("key"))
        flagged = newly_dominated.attach(
            newly_dominated.attach(edges, "a", "lost_a"), "b", "lost_b"
        )
        unresolved = flagged.where("lost_a IS NULL AND lost_b IS NULL")
        edges = materialize(unresolved.select(*edges.columns))


def ancestor_jumps(parents: DataFrame) -> list[Lookup]:
    """Build binary lifting lookups of the ancestors 1, 2, 4, ... steps up a forest.

    Each ``node`` with a ``parent`` maps to the ancestor reached (``top``) and the distance to it
    (``n_steps``). Jumps stop early at a root, and every jump in the last lookup ends at one.
    """
    parent_jump = struct(col("parent").alias("top"), lit(1).alias("n_steps"))
    levels = [Lookup(parents.select("node", parent_jump))]
    while True:
        chained = levels[-1].attach(
            levels[-1].table.select("*", "value.*"), "top", "above"
        )
        if chained.where(isnotnull("above")).isEmpty():
            return levels
        doubled = col("above").withField(
            "n_steps", col("n_steps") + col("above.n_steps")
        )
        levels.append(Lookup(chained.select("key", coalesce(doubled, "value"))))


def with_ancestors(nodes: DataFrame, jumps: list[Lookup]) -> DataFrame:
    """Return each ``node`` and all its ancestors, using the lookups from ``ancestor_jumps``."""
    for level in jumps:
        node_and_ancestor = explode(array_compact(array("node", "jump.top"))).alias(
            "node"
        )
        nodes = level.attach(nodes, "node", "jump").select(node_and_ancestor).distinct()
    return nodes


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(inline(directions), *edges.drop("a", "b").columns)


def _solve_chunks(
    edges: DataFrame, columns: list[str], solver: ChunkSolver, schema: StructType
) -> DataFrame:
    """Run ``solver`` on chunks of edges, co-located by ``block`` if present, otherwise by ``a``.

    Rebalancing splits a high-degree node's edges across tasks to avoid skew. Sorting keeps the
    chunks deterministic across task retries.
    """
    schema = schema.toNullable()
    chunk_size = CHUNK_EDGES
    arrow_schema = to_arrow_schema(schema)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= chunk_size:
                rows = pa.concat_batches(buffer)
                yield rows[:chunk_size]
                buffer = [rows[chunk_size:]]
        if sum(map(len, buffer)):
            yield pa.concat_batches(buffer)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if result := solver(*chunk.columns):
                yield pa.record_batch(result, arrow_schema)

    partition_key = "block" if "block" in edges.columns else "a"
    ordered = edges.hint("rebalance", partition_key).sortWithinPartitions(
        partition_key, *columns
    )
    return ordered.select(*columns).mapInArrow(solve_partition, schema)


def _encode_nodes(a: pa.Array, b: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct nodes and the node indices of the endpoints ``a`` and ``b``.

    Arrow cannot dictionary-encode structs, so struct nodes are encoded one field at a time.
    """
    endpoints = pa.concat_arrays([a, b])
    indices = np.zeros(len(endpoints), np.int64)
    for field in (
        endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
    ):
        codes = (
            indices * len(endpoints)
            + field.dictionary_encode("encode").indices.to_numpy()
        )
        _, first_positions, indices = np.unique(
            codes, return_index=True, return_inverse=True
        )
    return endpoints.take(first_positions), indices.reshape(2, -1)


def _local_roots(a: pa.Array, b: pa.Array, lot_a: pa.Array, lot_b: pa.Array) -> list:
    """Map each node to the node in its component with the lowest hash (``lot_a``, ``lot_b``)."""
    nodes, endpoints = _encode_nodes(a, b)
    hashes = np.empty(len(nodes), np.int64)
    hashes[endpoints] = lot_a.to_numpy(), lot_b.to_numpy()
    by_hash = hashes.argsort()
    roots = label_components(*by_hash.argsort()[endpoints], len(nodes))
    return [nodes.take(by_hash), nodes.take(by_hash[roots])]


def _cluster_paths(edges: DataFrame) -> DataFrame:
    """Return each node's ``path`` of nested connected clusters, starting with its component.

    Each chunk contracts its local components into roots chosen by hash. A node in several chunks
    links their roots, and these links form the next, smaller graph (Bögeholz et al., ICDE 2020).
    """
    levels, edges = [], edges.select("a", "b")
    schema = edges.toDF("node", "root").schema
    while not levels or not edges.isEmpty():
        hash_columns = {f"lot_{end}": xxhash64(end, lit(len(levels))) for end in "ab"}
        hashed = _symmetrize_edges(edges.distinct() if levels else edges).withColumns(
            hash_columns
        )
        roots = _solve_chunks(hashed, hashed.columns, _local_roots, schema)
        cluster = F.min("root").over(Window.partitionBy("node"))
        roots = materialize(roots.withColumn("cluster", cluster))
        levels.append(roots.select("node", "cluster").distinct())
        edges = roots.where("root != cluster").select("root", "cluster").toDF("a", "b")

    paths = levels.pop().select("node", array("cluster").alias("path"))
    for level in reversed(levels):
        with_parent_path = Lookup(paths).attach(level, "cluster", "path")
        path = coalesce(array_append("path", col("cluster")), array("cluster"))
        paths = with_parent_path.select("node", path.alias("path"))
    return paths


def _partition_by_cluster(edges: DataFrame) -> DataFrame:
    """Assign edges to blocks in cluster order, so that few paths cross a block boundary."""
    ordered = (
        Lookup(_cluster_paths(edges))
        .attach(edges, "a", "path")
        .orderBy("path", "a", "b")
    )
    block = floor(monotonically_increasing_id() / CHUNK_EDGES)
    return materialize(ordered.select(*edges.columns, block.alias("block")))


def _local_spanning_forest(a: pa.Array, b: pa.Array, link: pa.Array) -> list:
    """Compute a chunk's minimum spanning forest with Borůvka's algorithm."""
    by_weight = pc.sort_indices(
        link, [(field.name, "ascending") for field in link.type]
    ).to_numpy()
    nodes, endpoints = _encode_nodes(a, b)
    remaining = by_weight
    endpoints = endpoints[:, by_weight]
    selected = [by_weight[:0]]
    while (is_cross_edge := endpoints[0] != endpoints[1]).any():
        remaining = remaining[is_cross_edge]
        endpoints = endpoints[:, is_cross_edge]
        min_edges = np.unique(np.unique(endpoints.T, return_index=True)[1] // 2)
        selected.append(remaining[min_edges])
        endpoints = label_components(*endpoints[:, min_edges], len(nodes))[endpoints]
    return [column.take(np.concatenate(selected)) for column in (a, b, link)]


def _drop_local_cycles(edges: DataFrame) -> DataFrame:
    return materialize(
        _solve_chunks(edges, edges.columns, _local_spanning_forest, edges.schema)
    )


def _build_out_edge_lookup(
    sources: np.ndarray, n_nodes: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps an array of nodes to the indices of their outgoing edges."""
    by_source = np.argsort(sources)
    degrees = np.bincount(sources, minlength=n_nodes)
    end_offsets = degrees.cumsum()

    def get_out_edges(nodes: np.ndarray) -> np.ndarray:
        shifts = (end_offsets[nodes] - degrees[nodes].cumsum()).repeat(degrees[nodes])
        return by_source[shifts + np.arange(len(shifts))]

    return get_out_edges


def _relax_edges(
    a: pa.Array, b: pa.Array, distance: pa.Array, at_a: pa.Array, at_b: pa.Array
) -> list:
    """Relax a chunk's edges until convergence and return the nodes with improved labels.

    Each label is encoded as one integer that sorts by cost and then by origin.
    """
    nodes, endpoints = _encode_nodes(a, b)
    input_labels, (sources, targets) = pa.concat_arrays([at_a, at_b]), endpoints
    costs, origins = input_labels.drop_null().flatten()
    origin_ids = origins.unique().sort(null_placement="at_start")
    codes = (
        np.asarray(costs, np.int64) * len(origin_ids)
        + pc.index_in(origins, origin_ids).to_numpy()
    )
    initial = np.full(len(nodes), UNREACHED)
    initial[endpoints.ravel()[np.asarray(input_labels.is_valid())]] = codes

    labels = initial.copy()
    weights = np.asarray(distance, np.int64) * len(origin_ids)
    get_out_edges = _build_out_edge_lookup(sources, len(nodes))
    frontier = np.flatnonzero(initial < UNREACHED)
    while len(frontier):
        edges = get_out_edges(frontier)
        candidates = labels[sources[edges]] + weights[edges]
        frontier = np.unique(targets[edges][candidates < labels[targets[edges]]])
        np.minimum.at(labels, targets[edges], candidates)

    improved = np.flatnonzero(labels < initial)
    cost, origin = np.divmod(labels[improved], len(origin_ids))
    fields = [pa.array(cost, costs.type), origin_ids.take(origin)]
    return [
        nodes.take(improved),
        pa.StructArray.from_arrays(fields, fields=list(input_labels.type)),
    ]


def _resolve_local_dominance(a: pa.Array, b: pa.Array, above_a: pa.Array) -> list:
    """Return the nodes dominated by a selected node in this chunk.

    A node is selected once all its predecessors in the full graph are known to be dominated.
    """
    nodes, (sources, targets) = _encode_nodes(a, b)
    get_out_edges = _build_out_edge_lookup(sources, len(nodes))
    is_dominated = np.zeros(len(nodes), bool)
    in_degrees = np.full(len(nodes), -1)
    in_degrees[sources] = above_a.fill_null(0).to_numpy()
    selected = np.flatnonzero(in_degrees == 0)
    while len(selected):
        dominated = targets[get_out_edges(selected)]
        newly_dominated = np.unique(dominated[~is_dominated[dominated]])
        is_dominated[newly_dominated] = True
        successors, n_resolved = np.unique(
            targets[get_out_edges(newly_dominated)], return_counts=True
        )
        in_degrees[successors] -= n_resolved
        selected = successors[in_degrees[successors] == 0]
    return [nodes.filter(is_dominated)]
