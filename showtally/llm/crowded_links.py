"""Exact link counts for dense (``crowded``) points, whose links exceed the neighbor list size.

Pairs are never materialized. A component's core consists of the dense points within half the
threshold angle of its center. The core is a clique, so its link counts follow from its size. All
other pairs involving a dense point are compared in bounded-size tiles that emit only counts.

The neighbor search may miss every link between a dense cluster and another component, so each tile
of dense points is first compared with all outside points not pruned by the triangle inequality.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from showtally.llm.batches import Batches, iter_struct_groups, to_list_array
from showtally.llm.neighbor_graph import unit_rows
from showtally.operators.skew import lookup, split_groups
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage

# Prevents rounding errors from incorrectly including a point in the core.
_COSINE_EPSILON = 1e-9
# Prevents rounding errors, which arccos amplifies, from excluding a point from a bounding ball.
_ANGLE_EPSILON = 1e-6


def find_component_links(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return staged (``root``, ``other_root``) pairs of components linked through a dense point.

    ``members`` is the same as for :func:`count_dense_links`, but its components may be incomplete.
    """
    node_hash = xxhash64("node")
    points = collect_list(struct("root", "vector"))
    tiles = stage(
        split_groups(members.filter("crowded"), ["root"], node_hash, tile_size)
        .groupBy("root", "part")
        .agg(F.min("node").alias("tile"), points.alias("points"))
    )
    bounding_balls = stage(
        tiles.mapInArrow(
            partial(_compute_bounding_balls, threshold),
            "root long, tile long, vector array<double>, reach double",
        )
    )
    candidates = stage(
        _collect_blocks(members.select("node", "root", "vector"), "node", tile_size)
        .crossJoin(stage(_collect_blocks(bounding_balls, "tile", tile_size)))
        .toDF("points", "balls")
        .mapInArrow(_find_candidate_tiles, "node long, tile long")
    )
    if candidates.isEmpty():
        return candidates.toDF("root", "other_root")
    candidate_blocks = stage(
        split_groups(candidates, ["tile"], node_hash, tile_size)
        .join(members, "node")
        .groupBy("tile", "part")
        .agg(points.alias("visitors"))
    )
    return stage(
        lookup(candidate_blocks, tiles.select("tile", "points"), ["tile"], "part")
        .mapInArrow(
            partial(_find_component_links_in_batches, threshold),
            "root long, other_root long",
        )
        .distinct()
    )


def count_dense_links(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count links with a ``crowded`` endpoint, as partial ``n_links`` to be summed per ``node``.

    ``members`` is a materialized table of complete components, with columns ``root``, ``node``,
    ``vector``, ``crowded`` and ``copies`` (the number of copies that a point represents).
    """
    dense = members.filter("crowded")
    centers = dense.groupBy("root").agg(
        min_by("vector", xxhash64("node")).alias("center")
    )

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            np.stack([a.values.to_numpy(), b.values.to_numpy()])
            for a, b in zip(left, right)
        )
        return pa.array([np.dot(*unit_rows(pair)) for pair in pairs], pa.float64())

    is_near_center = (
        cosine("vector", "center") >= math.sqrt((1 + threshold) / 2) + _COSINE_EPSILON
    )
    labeled_points = stage(
        lookup(members, centers, ["root"], "node")
        .withColumn("core", col("crowded") & is_near_center)
        .drop("center")
    )
    core = labeled_points.filter("core")
    core_sizes = core.groupBy("root").agg(F.sum("copies").alias("core_size"))
    core_link_counts = lookup(core, core_sizes, ["root"], "node").selectExpr(
        "node", "core_size - copies AS n_links"
    )
    return core_link_counts.unionByName(
        _count_in_tiles(labeled_points, threshold, tile_size)
    )


def _count_in_tiles(
    labeled_points: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    group_keys = ["root", "core", "crowded"]
    tiles = stage(
        split_groups(labeled_points, group_keys, xxhash64("node"), tile_size)
        .groupBy(*group_keys, "part")
        .agg(collect_list(struct("node", "copies", "vector")).alias("points"))
        .withColumn("tile", monotonically_increasing_id())
    )
    non_core = tiles.filter("NOT core").selectExpr(
        "root", "tile AS left", "crowded AS left_crowded"
    )
    pairs = stage(
        lookup(
            non_core, tiles.selectExpr(*group_keys, "tile AS right"), ["root"], "left"
        )
        .filter("(left_crowded OR crowded) AND (core OR left <= right)")
        .select("left", "right")
        .repartition(
            get_shuffle_partitions(labeled_points.sparkSession), "left", "right"
        )
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        tile_points = tiles.selectExpr(f"tile AS {side}", f"points AS {side}_points")
        pairs = lookup(pairs, tile_points, [side], other_side, "left")
    return pairs.mapInArrow(
        partial(_count_links_in_batches, threshold), "node long, n_links long"
    )


def _collect_blocks(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Group rows into blocks of about ``block_size`` vectors with the same dimension."""
    block_id = pmod(xxhash64(key), max(math.ceil(df.count() / block_size), 1))
    return (
        df.withColumn("block", block_id)
        .repartition(get_shuffle_partitions(df.sparkSession), "block")
        .groupBy("block", size("vector"))
        .agg(collect_list(struct(*df.columns)).alias("rows"))
        .select("rows")
    )


def _compute_bounding_balls(threshold: float, batches: Batches) -> Batches:
    """Compute each tile's medoid and a lower bound on its cosine to any point linked to the tile."""
    for batch in batches:
        centers, min_cosines = [], []
        for tile in iter_struct_groups(batch["points"]):
            unit_vectors = unit_rows(tile["vector"])
            centers.append(
                unit_vectors[np.argmax(unit_vectors @ unit_vectors.sum(axis=0))].copy()
            )
            angles = np.arccos(
                np.clip([(unit_vectors @ centers[-1]).min(), threshold], -1, 1)
            )
            max_angle = angles.sum() + _ANGLE_EPSILON
            min_cosines.append(
                math.cos(max_angle) if max_angle < math.pi else -math.inf
            )
        yield (
            batch.select(["root", "tile"])
            .append_column("vector", to_list_array(centers))
            .append_column("reach", pa.array(min_cosines))
        )


def _find_candidate_tiles(batches: Batches) -> Batches:
    for batch in batches:
        for points, balls in zip(
            iter_struct_groups(batch["points"]), iter_struct_groups(batch["balls"])
        ):
            if points["vector"].shape[1] == balls["vector"].shape[1]:
                is_in_ball = (
                    unit_rows(points["vector"]) @ balls["vector"].T >= balls["reach"]
                )
                point_idx, ball_idx = np.nonzero(
                    is_in_ball & (points["root"][:, None] != balls["root"])
                )
                yield pa.record_batch(
                    {"node": points["node"][point_idx], "tile": balls["tile"][ball_idx]}
                )


def _find_component_links_in_batches(threshold: float, batches: Batches) -> Batches:
    for batch in batches:
        for tile, candidates in zip(
            iter_struct_groups(batch["points"]), iter_struct_groups(batch["visitors"])
        ):
            is_linked = (
                unit_rows(candidates["vector"]) @ unit_rows(tile["vector"]).T
                >= threshold
            )
            other_roots = np.unique(candidates["root"][is_linked.any(axis=1)])
            roots = np.full(len(other_roots), tile["root"][0])
            yield pa.record_batch({"root": roots, "other_root": other_roots})


def _count_links_in_batches(threshold: float, batches: Batches) -> Batches:
    for batch in batches:
        for left, right in zip(
            iter_struct_groups(batch["left_points"]),
            iter_struct_groups(batch["right_points"]),
        ):
            is_linked = (
                unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= threshold
            )
            if left["node"][0] == right["node"][0]:
                np.fill_diagonal(is_linked, False)
            else:
                yield pa.record_batch(
                    {"node": right["node"], "n_links": left["copies"] @ is_linked}
                )
            yield pa.record_batch(
                {"node": left["node"], "n_links": is_linked @ right["copies"]}
            )
