"""Count each row's neighbours from the opposite side on a 2D integer grid, without a pairwise join.

Rows are aggregated to one per occupied cell, and the grid is split into tiles padded by the search radius (`reach`).
The number of cells per tile is bounded, and counts within a tile are differences of prefix sums. The cost
therefore scales with the number of rows, regardless of their density.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from vitalstrata.functions import named_exprs
from vitalstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tile width as a multiple of the search radius, excluding one radius of padding on each side.
_TILE_SIZE_IN_RADII = 6


def count_opposite_neighbours(
    df: DataFrame, key: Sequence[str], side_col: str, reach: Mapping[str, int]
) -> DataFrame:
    """Add `nearby`, the count of rows with the same key and opposite boolean `side_col` within `reach` on both axes.

    `reach` maps two integer columns to the maximum difference allowed in each. `df` is read twice.
    """
    cells = df.groupBy(*key, side_col, *reach).count().dropna()
    in_tile_conditions = []
    for axis, radius in reach.items():
        tile_width = _TILE_SIZE_IN_RADII * radius
        tile_origins = ", ".join(
            f"{bound} - pmod({bound}, {tile_width})"
            for bound in (f"{axis} - {radius}", f"{axis} + {radius}")
        )
        cells = cells.selectExpr(
            "*", f"explode(array_distinct(array({tile_origins}))) AS {axis}_tile"
        )
        in_tile_conditions.append(f"{axis}_tile = {axis} - pmod({axis}, {tile_width})")
    u, v = (f"{axis} - {axis}_tile + {radius}" for axis, radius in reach.items())
    collect_cells_sql = f"collect_list(struct({', '.join(reach)}, {side_col} AS side, {u} AS u, {v} AS v, count))"
    tiles = cells.groupBy(*key, *(f"{axis}_tile" for axis in reach)).agg(
        *named_exprs(spots=collect_cells_sql)
    )
    schema = StructType([*tiles.schema]).add("nearby", ArrayType(LongType()))
    counts = (
        tiles.mapInArrow(partial(_count_in_tiles, reach=tuple(reach.values())), schema)
        .selectExpr("* EXCEPT (spots, nearby)", "inline(arrays_zip(spots, nearby))")
        .selectExpr("*", *(f"spots.{axis}" for axis in reach))
        .filter(" AND ".join(in_tile_conditions))
        .selectExpr(*key, f"spots.side AS {side_col}", *reach, "nearby")
    )
    return df.join(counts, [*key, side_col, *reach], "left").fillna(0, "nearby")


def _count_in_tiles(
    batches: Iterator[pa.RecordBatch], reach: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    radius_u, radius_v = reach
    size_u, size_v = ((_TILE_SIZE_IN_RADII + 2) * radius for radius in reach)
    for batch in batches:
        tiles = batch["spots"]
        side, u, v, count = (
            np.asarray(tiles.flatten().field(name))
            for name in ("side", "u", "v", "count")
        )
        # Index cells in row-major order, so that each grid row of a tile and side is a contiguous range.
        plane = 2 * np.asarray(tiles.value_parent_indices()) + side
        flat_index = (plane * size_v + v) * size_u + u
        order = np.argsort(flat_index)
        opposite_index = (((plane ^ 1) * size_v + v) * size_u + u)[order]
        flat_index = flat_index[order]
        prefix_sums = np.concatenate([[0], count[order].cumsum()])
        neighbour_counts = np.zeros_like(count)
        for v_offset in range(-radius_v, radius_v + 1):
            start = opposite_index + v_offset * size_u - radius_u
            neighbour_counts += (
                prefix_sums[flat_index.searchsorted(start + 2 * radius_u, "right")]
                - prefix_sums[flat_index.searchsorted(start)]
            )
        yield batch.append_column(
            "nearby",
            pa.ListArray.from_arrays(
                tiles.offsets, neighbour_counts[np.argsort(order)]
            ),
        )
