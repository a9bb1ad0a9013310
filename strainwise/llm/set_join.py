"""Set similarity self-join that counts links using prefix trees, without emitting pairs.

Each set is replicated to the home blocks of its prefix tokens. Near-duplicates share the same few
home blocks, so a set is shuffled a few times instead of once per token. Each block indexes its sets
in a prefix tree and traverses it. To avoid double counting, a link is counted only in the home
block of the pair's first common token.

A block too large for one task is split into parts, and each pair of parts forms a tile. Before the
split, sets close to the block's pivot (its most typical member) are grouped into a clique. Clique
members are pairwise similar by the triangle inequality, so their links are counted directly and
they only need to be compared with sets outside the clique.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from strainwise.kernels.components import label_components
from strainwise.llm.prefix_tree import PrefixTree
from strainwise.operators.partitioning import (
    join_salted,
    get_shuffle_partitions,
    with_group_aggregates,
)
from strainwise.storage import materialize

# A set's weight is its token count plus a fixed bookkeeping overhead.
MAX_PARTITION_WEIGHT = 1 << 18
SET_OVERHEAD_WEIGHT = 256
NO_CLIQUE = -1

_LINK_SCHEMA = pa.schema([(name, pa.int64()) for name in ("node", "n_links", "root")])
_TILE_KEYS = ("block", "stored_part", "probing_part")


class _TileEntry(NamedTuple):
    """A set assigned to a tile."""

    block: int
    stored_part: int
    probing_part: int
    part: int
    node: int
    clique: int
    copies: int
    size: int
    tokens: bytes
    at_home: list[bool]


def join_similar_sets(
    sets: DataFrame, percent: int, part_weight: int = MAX_PARTITION_WEIGHT
) -> DataFrame:
    """Return rows of ``node``, a partial ``n_links`` count, and a ``root`` those links connect to.

    ``sets`` is the materialized output of ``build_shingle_sets``. A node's ``n_links`` values sum
    to the total ``copies`` of all other nodes similar to it. The node-to-root edges span the
    connected components.
    """
    sets = sets.filter("n_tokens > 0").withColumn(
        "weight", col("n_tokens") + SET_OVERHEAD_WEIGHT
    )
    members = sets.select(
        "node", "weight", explode(array_distinct("homes")).alias("block")
    )
    cliques = materialize(_find_cliques(sets, members, percent, part_weight))
    clique_totals = with_group_aggregates(
        cliques, ["clique"], total=F.sum("copies"), root=F.min("node")
    )
    clique_links = clique_totals.select(
        "node", (col("total") - col("copies")).alias("n_links"), "root"
    )

    members_with_clique = members.join(cliques.drop("copies"), "node", "left").fillna(
        {"clique": NO_CLIQUE}
    )
    tile_entries = (
        sets.join(_parts(members_with_clique, part_weight), "node")
        .withColumn(
            "at_home", transform("homes", lambda home_block: home_block == col("block"))
        )
        .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumn("stored_part", least("part", "other"))
        .withColumn("probing_part", greatest("part", "other"))
    )
    return _join_tiles(tile_entries.select(*_TileEntry._fields), percent).union(
        clique_links
    )


def _find_cliques(
    sets: DataFrame, members: DataFrame, percent: int, part_weight: int
) -> DataFrame:
    """Find nodes close to the pivot of their heaviest block, if that block exceeds ``part_weight``.

    Two sets containing ``x`` and ``y`` of a pivot's ``n`` tokens share at least ``x + y - n``
    tokens. Each member must contribute its half of the required overlap, so it can be checked
    independently.
    """

    def count_common_tokens(token_sets: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(s.as_py(), np.uint64) for s in pair]
            for pair in zip(token_sets, pivots)
        )
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], "int64"
        )

    heaviest_blocks = materialize(
        with_group_aggregates(members, ["block"], load=F.sum("weight"))
        .filter(col("load") > part_weight)
        .groupBy("node")
        .agg(max_by("block", struct("load", "block")).alias("clique"))
    )
    candidates = heaviest_blocks.join(
        sets.select("node", "copies", "size", "tokens", "commonness"), "node"
    )
    pivot = max_by("tokens", struct("commonness", "node"))
    pivot_overlap = arrow_udf(count_common_tokens, "long")("tokens", "pivot")
    overlap_margin = 2 * pivot_overlap - shiftright(octet_length("pivot"), 3)
    is_close = (100 + percent) * overlap_margin >= 2 * percent * col("size")
    clique_members = with_group_aggregates(candidates, ["clique"], pivot=pivot).filter(
        is_close
    )
    return clique_members.select("node", "copies", "clique")


def _parts(members: DataFrame, part_weight: int) -> DataFrame:
    """Assign each member a ``part`` of its block, to compare with the block's first ``n_met`` parts.

    The block's heaviest clique occupies the last parts, which are not compared with each other.
    """
    in_clique = col("clique") != NO_CLIQUE
    main_clique = F.max(when(in_clique, struct("weight", "n_sets", "clique")))
    block_stats = (
        members.groupBy("block", "clique")
        .agg(F.sum("weight").alias("weight"), count("*").alias("n_sets"))
        .groupBy("block")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("n_sets").alias("n_sets"),
            main_clique.alias("main"),
        )
        .filter("n_sets > 1")
    )

    def count_parts(weight: Column, n_sets: Column) -> Column:
        return least(ceil(weight / part_weight), n_sets)

    main_weight, n_main_sets = (
        coalesce(f"main.{name}", lit(0)) for name in ("weight", "n_sets")
    )
    layouts = block_stats.select(
        "block",
        col("main.clique").alias("main"),
        count_parts(main_weight, n_main_sets).alias("n_main"),
        count_parts(col("weight") - main_weight, col("n_sets") - n_main_sets).alias(
            "n_other"
        ),
    )
    assignments = join_salted(members, layouts, ["block"]).selectExpr(
        "node",
        "block",
        "clique",
        "if(clique = main, n_other + pmod(hash(node), n_main), pmod(hash(node), n_other)) AS part",
        "if(clique = main, n_other, n_other + n_main) AS n_met",
    )
    return assignments.filter("n_met > 0")


def _join_tiles(seats: DataFrame, percent: int) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            _TileEntry(**row)
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        tiles = groupby(entries, key=lambda entry: entry[: len(_TILE_KEYS)])
        results = (
            row for _, members in tiles for row in _join_tile(list(members), percent)
        )
        while batch_rows := list(islice(results, 10_000)):
            yield pa.record_batch(list(np.array(batch_rows, np.int64).T), _LINK_SCHEMA)

    by_tile = seats.repartition(
        get_shuffle_partitions(seats), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "node")
    return by_tile.mapInArrow(join_partition, "node long, n_links long, root long")


def _join_tile(seats: list[_TileEntry], percent: int) -> list[list[int]]:
    """Return each linked node with its link count and lowest connected node within the tile."""
    metadata = [
        (entry.node, entry.clique, entry.copies, entry.size, entry.part)
        for entry in seats
    ]
    nodes, cliques, copies, sizes, parts = np.array(metadata).T
    build_indices = np.flatnonzero(parts == seats[0].stored_part)
    probe_indices = np.flatnonzero(parts == seats[0].probing_part)
    if not len(build_indices) or not len(probe_indices):
        return []
    sets = [np.frombuffer(entry.tokens, np.uint64) for entry in seats]
    block_tokens = np.concatenate(
        [tokens[np.flatnonzero(entry.at_home)] for tokens, entry in zip(sets, seats)]
    )
    tree = PrefixTree([sets[i] for i in build_indices], sizes[build_indices])
    is_similar = tree.similar(
        [sets[i] for i in probe_indices], sizes[probe_indices], percent, block_tokens
    )

    adjacency = np.zeros((len(seats), len(seats)), bool)
    adjacency[np.ix_(probe_indices, build_indices)] = is_similar
    is_uncounted = (cliques != cliques[:, None]) | (cliques == NO_CLIQUE)
    src, dst = np.nonzero(np.triu(adjacency | adjacency.T, 1) & is_uncounted)
    n_links = np.bincount(src, copies[dst], len(seats)) + np.bincount(
        dst, copies[src], len(seats)
    )
    roots = nodes[label_components(src, dst, len(seats))]
    return np.column_stack([nodes, n_links.astype(np.int64), roots])[
        n_links > 0
    ].tolist()
