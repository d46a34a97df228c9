"""Merge adjacent grid cells into regions using connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, inline, lit, struct

from milepost.functions.geo import Grid
from milepost.storage import materialize

# (dx, dy) offsets for four of a cell's eight neighbours. Edges are undirected, so the rest are covered by symmetry.
_NEIGHBOURS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def label_regions(
    cells: DataFrame, grid: Grid, first_tile: int = 128, tile_growth: int = 8
) -> DataFrame:
    """Add `region_id`, the smallest `cell_id` in each cell's connected component.

    Cells are adjacent if they share a side or a corner, and grid rows don't wrap around. The first pass finds
    components within square tiles, one task per tile. Each later pass merges them within larger tiles, using
    only the edges that cross the previous tile boundaries. The number of passes therefore depends on the
    grid size, not on the diameter of the components.
    """
    offsets = array(
        *(struct(lit(x).alias("dx"), lit(y).alias("dy")) for x, y in _NEIGHBOURS)
    )
    edges = (
        cells.select(col("cell_id").alias("one"), inline(offsets))
        .filter((grid.cell_x("one") + col("dx")).between(0, grid.columns - 1))
        .select(
            "one", (col("one") + col("dx") + grid.columns * col("dy")).alias("other")
        )
        .join(cells.select(col("cell_id").alias("other")), "other", "left_semi")
    )

    def get_tile_id(cell_col: str, tile_size: int) -> Column:
        return floor(grid.cell_x(cell_col) / tile_size) + grid.columns * floor(
            grid.cell_y(cell_col) / tile_size
        )

    labelled = cells.withColumn("region_id", col("cell_id"))
    tile_size = first_tile
    while True:
        within_tile = get_tile_id("one", tile_size) == get_tile_id("other", tile_size)
        pairs = edges.filter(within_tile).withColumn(
            "tile", get_tile_id("one", tile_size)
        )
        for endpoint in ("one", "other"):
            regions = labelled.select(col("cell_id").alias(endpoint), "region_id")
            pairs = (
                pairs.join(regions, endpoint)
                .drop(endpoint)
                .withColumnRenamed("region_id", endpoint)
            )
        merged = (
            pairs.distinct()
            .groupBy("tile")
            .applyInArrow(_find_connected_components, "region_id int, merged_id int")
        )
        labelled = materialize(
            labelled.join(merged, "region_id", "left").select(
                *cells.columns, coalesce("merged_id", "region_id").alias("region_id")
            )
        )
        if tile_size >= max(grid.columns, grid.rows):
            return labelled
        edges, tile_size = edges.filter(~within_tile), tile_size * tile_growth


def _find_connected_components(pairs: pa.Table) -> pa.Table:
    """Map each id in one tile's edge list to the smallest id in its component, using vectorized union-find."""
    endpoints = np.stack([pairs["one"].to_numpy(), pairs["other"].to_numpy()])
    ids = np.unique(endpoints)
    src, dst = ids.searchsorted(endpoints)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"region_id": ids, "merged_id": ids[root]})
