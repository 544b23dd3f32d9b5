"""Near-duplicate clustering by exact n-gram Jaccard similarity, using a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A @ A.T holds all pairwise overlaps. A block is multiplied only if a
pair in it can reach the minimum overlap required by the two set sizes (Bayardo, Ma and Srikant, WWW 2007):

1. Deduplicate identical texts. Drop columns with a single entry, which contribute to no overlap, and then rows with
   too few remaining columns.
2. Apply prefix filtering: with columns sorted by ascending frequency, two similar rows share a column in their
   prefixes. Prefix columns with the same minimum doc_id form a block, so each row is sent to only a few blocks.
3. Multiply blocks in tiles of bounded size. Each tile emits a spanning forest instead of all matching pairs.
4. Randomly partition each block larger than a tile twice, replicating its most typical row to every partition. This
   connects a large cluster of near duplicates in linear time, whether they match each other or only their original.
   Then multiply only the tiles that could still merge two groups.

No matches are missed, regardless of block size. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from trustgauge.llm.arrays import lengths_to_offsets, iter_utf8_bytes
from trustgauge.llm.batches import BATCH_BYTES, TextBatches
from trustgauge.llm.shingles import ShingleSets, build_shingle_sets
from trustgauge.llm.tile_product import find_spanning_edges
from trustgauge.operators.graph import connected_components
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize, materialize_measured, session_settings

_BYTES_PER_WORD = 6
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATRIX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "columns": pa.list_(pa.int64()),
        "front": pa.int32(),
        "smaller_front": pa.int32(),
        "typicality": pa.float64(),
    }
)


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on rows and nonzero cells for each side of a tile. Affects performance, not results."""

    rows: int = 512
    cells: int = 400_000

    def parts(self, condition: Column) -> Column:
        """Return an aggregate for the number of partitions needed by the block members matching `condition`."""
        total_cells = F.sum(when(condition, col("cells")))
        return ceil(greatest(count_if(condition) / self.rows, total_cells / self.cells))


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tile: TileSize = TileSize(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning (doc_id, n_shingles, component_id) for each row of `docs`.

    Each document is represented by its set of `width`-word shingles, with ASCII letters lowercased; a shorter document
    is a single shingle. Two documents match if their Jaccard similarity is at least `threshold`. `component_id` is the
    minimum doc_id in the connected component.

    A text that is null or has no words has no shingles and never matches. A row with a null doc_id never matches and
    has a null component. Rows with the same doc_id are connected. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    batches = TextBatches(docs, batch_bytes)
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        matrix = materialize(_build_incidence_matrix(batches, width, min_similarity))
    groups = _find_duplicate_groups(
        matrix.where((col("front") > 0) & isnotnull("doc_id")), min_similarity, tile
    )

    unique_docs = lookup_join(
        matrix.select("doc_id", "digest", "n_shingles"), groups, ["doc_id"]
    )
    by_digest = unique_docs.select(
        "digest", "n_shingles", coalesce("group", "doc_id").alias("group")
    )
    can_match = (col("n_shingles") > 0) & isnotnull("doc_id")
    component = when(can_match, col("group")).otherwise(col("doc_id"))
    return lookup_join(batches.digests, by_digest, ["digest"]).select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the minimum doc_id in each group. All columns are preserved.

    If several rows share that doc_id, the one whose text sorts last is kept. Rows with a null doc_id are always kept.
    """
    representatives = near_duplicate_groups(docs, width, threshold).where(
        col("doc_id") == col("component_id")
    )
    id_counts, metrics = materialize_measured(
        representatives.groupBy("doc_id").count(), repeated=count_if(col("count") > 1)
    )

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return docs.join(ids.select("doc_id"), "doc_id", "left_semi")

    deduplicated = docs.where(isnull("doc_id")).unionByName(
        filter_by_ids(id_counts.where(col("count") == 1))
    )
    if not metrics["repeated"]:
        return deduplicated
    duplicates_by_id = filter_by_ids(id_counts.where(col("count") > 1)).groupBy(
        "doc_id"
    )
    return deduplicated.unionByName(
        duplicates_by_id.agg(max_by(struct("*"), struct("text")).alias("row")).select(
            "row.*"
        )
    )


def _build_incidence_matrix(
    batches: TextBatches, width: int, share: Fraction
) -> DataFrame:
    """Build one row per distinct text. `columns` lists its shared shingles, rarest first, or is empty if it can't match.

    `front` is the prefix length: any similar row shares one of the first `front` columns. If that row is at least as
    large as this one, the required overlap is higher and the `smaller_front` prefix applies. `typicality` is the mean
    frequency of the row's shingles.
    """

    def extract_shingles(unique_docs: pa.Table) -> ShingleSets:
        return build_shingle_sets(list(iter_utf8_bytes(unique_docs["text"])), width)

    def to_matrix_rows(
        unique_docs: pa.Table, shingles: ShingleSets, counts: np.ndarray
    ) -> pa.Table:
        sizes = np.bincount(shingles.owners, minlength=len(unique_docs))
        num_shared = np.bincount(
            shingles.owners[counts > 1], minlength=len(unique_docs)
        )
        prefix_len, short_prefix_len = (
            num_shared + 1 + sizes * -ratio.numerator // ratio.denominator
            for ratio in (share, 2 * share / (1 + share))
        )
        indices = np.flatnonzero((counts > 1) & (prefix_len > 0)[shingles.owners])
        indices = indices[
            np.argsort(
                shingles.owners[indices].astype(np.int64) << 32 | counts[indices],
                kind="stable",
            )
        ]
        columns = pa.ListArray.from_arrays(
            lengths_to_offsets(num_shared * (prefix_len > 0)),
            shingles.hashes[indices].view(np.int64),
        )
        mean_frequency = np.bincount(
            shingles.owners[indices], counts[indices], len(unique_docs)
        ) / np.maximum(sizes, 1)
        fields = [
            unique_docs["doc_id"],
            unique_docs["digest"],
            sizes,
            columns,
            prefix_len,
            short_prefix_len,
            mean_frequency,
        ]
        return pa.table(fields, schema=_MATRIX_SCHEMA)

    return batches.map_with_counts(
        extract_shingles, to_matrix_rows, _MATRIX_SCHEMA, _BYTES_PER_WORD
    )


def _find_duplicate_groups(
    rows: DataFrame, share: Fraction, tile: TileSize
) -> DataFrame:
    """Return (doc_id, group) for each row that has a match, where `group` is the minimum doc_id in its component."""
    members = materialize(_assign_blocks(rows))
    centre = F.max(struct("typicality", "doc_id"))["doc_id"]
    blocks = members.groupBy("block").agg(
        tile.parts(lit(True)).alias("parts"), centre.alias("centre")
    )
    blocks, metrics = materialize_measured(
        blocks.where(col("parts") > 1), large=count("*")
    )
    labels = _find_components(
        materialize(_multiply(_build_initial_tiles(members, blocks), rows, share))
    )
    if metrics["large"]:
        labels = materialize(labels)
        large_block_members = _with_group_labels(
            lookup_join(members, blocks, ["block"], "left_semi"),
            labels,
            "doc_id",
            "group",
        )
        edges = _multiply(
            _build_remaining_tiles(materialize(large_block_members), tile), rows, share
        )
        edges = _with_group_labels(
            _with_group_labels(edges, labels, "src", "src"), labels, "dst", "dst"
        )
        cross_group_edges, metrics = materialize_measured(
            edges.where("src != dst").distinct(), size=count("*")
        )
        if metrics["size"]:
            merged = materialize(_find_components(cross_group_edges))
            labels = (
                _with_group_labels(labels, merged, "group", "group")
                .unionByName(merged)
                .distinct()
            )
    labels = materialize(labels)
    min_doc_ids = labels.groupBy("group").agg(F.min("doc_id").alias("least"))
    return lookup_join(labels, min_doc_ids, ["group"]).select(
        "doc_id", col("least").alias("group")
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Assign rows to blocks, with their nonzero count in `cells`. `left` flags rows that can be the smaller of a pair."""
    member_cols = ("doc_id", "cells", "typicality")
    exploded_prefix = posexplode(F.slice("columns", 1, "front")).alias(
        "place", "column"
    )
    entries = rows.withColumn("cells", size("columns")).select(
        *member_cols, "smaller_front", exploded_prefix
    )
    entries = entries.select(
        "column", *member_cols, (col("place") < col("smaller_front")).alias("left")
    )
    blocks = (
        entries.groupBy("column")
        .agg(
            F.min("doc_id").alias("block"),
            (bool_or("left") & (count("*") > 1)).alias("has_pair"),
        )
        .where("has_pair")
        .drop("has_pair")
    )
    assignments = lookup_join(entries, blocks, ["column"], "inner")
    return assignments.groupBy("block", *member_cols).agg(bool_or("left").alias("left"))


def _hash_partition_id(num_parts_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("doc_id", *salt_cols), num_parts_col)


def _build_initial_tiles(members: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Build one tile per small block. Randomly partition each large block twice, adding its centre to every tile."""
    salts = lit([0, 1])
    partitioned = (
        lookup_join(members, large_blocks, ["block"])
        .withColumn("order", explode(when(isnull("parts"), lit([0])).otherwise(salts)))
        .select(
            "block",
            "order",
            _hash_partition_id("parts", "block", "order").alias("part"),
            "doc_id",
            "left",
        )
    )
    partition_ids = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    centres = large_blocks.withColumn("order", explode(salts)).select(
        "block",
        "order",
        partition_ids,
        col("centre").alias("doc_id"),
        lit(True).alias("left"),
    )
    tile_key = struct("block", "order", "part").alias("tile")
    return partitioned.unionByName(centres).select(
        tile_key, "doc_id", "left", lit(True).alias("right")
    )


def _build_remaining_tiles(members: DataFrame, tile: TileSize) -> DataFrame:
    """Build tiles covering every pair in a large block, except pairs within its largest `group`.

    The tiles form two products: all left rows by the rows outside that group, and the left rows outside it by the rows
    inside it.
    """
    group_sizes = members.groupBy("block", "group").count()
    largest_groups = group_sizes.groupBy("block").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    in_largest = col("group") == col("largest")
    left = col("left")
    products = array(
        struct(
            lit(0).alias("product"), left.alias("left"), (~in_largest).alias("right")
        ),
        struct(
            lit(1).alias("product"),
            (left & ~in_largest).alias("left"),
            in_largest.alias("right"),
        ),
    )
    factors = materialize(
        lookup_join(members, largest_groups, ["block"]).select(
            "block", "doc_id", "cells", inline(products)
        )
    )
    grids = factors.groupBy("block", "product").agg(
        tile.parts(col("left")).alias("height"), tile.parts(col("right")).alias("width")
    )

    def replicate_to_tiles(
        side: str, num_parts_col: str, other_num_parts_col: str
    ) -> Column:
        def build_assignment(other_part_id: Column) -> Column:
            part_id = _hash_partition_id(num_parts_col)
            is_left = side == "left"
            coordinates = (
                array(part_id, other_part_id)
                if is_left
                else array(other_part_id, part_id)
            )
            tile_key = struct("block", "product", coordinates.alias("spot"))
            return struct(
                tile_key.alias("tile"),
                lit(is_left).alias("left"),
                lit(not is_left).alias("right"),
            )

        side_assignments = transform(
            sequence(lit(0), col(other_num_parts_col) - 1), build_assignment
        )
        return when(
            col(side) & (col(other_num_parts_col) > 0), side_assignments
        ).otherwise(array())

    assignments = concat(
        replicate_to_tiles("left", "height", "width"),
        replicate_to_tiles("right", "width", "height"),
    )
    return lookup_join(factors, grids, ["block", "product"]).select(
        "doc_id", inline(assignments)
    )


def _multiply(tiles: DataFrame, rows: DataFrame, share: Fraction) -> DataFrame:
    """Compute each tile's product and return its spanning forest edges (src, dst)."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return find_spanning_edges(tile.sort_by("doc_id"), share)

    tile_rows = lookup_join(
        tiles, rows.select("doc_id", "n_shingles", "columns"), ["doc_id"], "inner"
    )
    return tile_rows.groupBy("tile").applyInArrow(
        find_tile_edges, "src BIGINT, dst BIGINT"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("doc_id", "group")


def _with_group_labels(
    rows: DataFrame, labels: DataFrame, node: str, output: str
) -> DataFrame:
    """Set `output` to the group label of the document in column `node`, defaulting to the document's own ID."""
    joined = lookup_join(rows, labels.toDF(node, "label"), [node])
    return joined.withColumn(output, coalesce("label", node)).drop("label")
