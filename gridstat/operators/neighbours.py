"""Grid neighbourhoods without windows or self-joins.

Each retained cell sends its value to every cell whose neighbourhood it
belongs to (one row per kernel offset), and a single hash aggregate on the
receiving cell yields the neighbourhood sums L, W and Q. The zero offset is
always sent - with weight 0 when a cell is not its own neighbour - so a
receiving cell is kept exactly when it is itself retained, isolated cells
keep a row, and no empty cell is invented. The cost is one shuffle of at most
``(2r + 1)^2`` rows per retained cell, and no group can hold more rows than
the kernel has offsets, however skewed the points were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KERNELS = ("queen", "rook")


def kernel_offsets(kernel: str = "queen", radius: int = 1,
                   include_self: bool = True) -> list[tuple[int, int, float]]:
    """(dy, dx, w) offsets of a unit-weight kernel; (0, 0) is always listed.

    ``queen``: the (2r + 1) x (2r + 1) block. ``rook``: cells along the two
    axes within ``radius`` (the four edge neighbours for radius 1).
    """
    if kernel not in KERNELS:
        raise ValueError(f"kernel must be one of {KERNELS}, not {kernel!r}")
    if radius < 0:
        raise ValueError("radius must be >= 0")
    out = []
    for dy in range(-radius, radius + 1):
        for dx in range(-radius, radius + 1):
            if kernel == "rook" and dy != 0 and dx != 0:
                continue
            if dy == 0 and dx == 0:
                out.append((0, 0, 1.0 if include_self else 0.0))
            else:
                out.append((dy, dx, 1.0))
    return out


def _offsets_column(offsets: Sequence[tuple[int, int, float]]):
    """The offsets as one literal ``array<struct<dy:int, dx:int, w:double>>``.

    Written as a single SQL literal so that building the plan costs one call
    into the JVM instead of one per offset field.
    """
    items = ", ".join(f"named_struct('dy', {int(dy)}, 'dx', {int(dx)}, 'w', CAST({float(w)!r} AS DOUBLE))"
                      for dy, dx, w in offsets)
    return F.expr(f"array({items})")


def neighbourhood(cells: DataFrame, kernel: str = "queen", radius: int = 1,
                  include_self: bool = True, by: Sequence[str] = (), value: str = "count",
                  offsets: Sequence[tuple[int, int, float]] | None = None) -> DataFrame:
    """Neighbourhood sums of every cell in ``cells`` (per ``by`` group).

    The neighbours of cell i are the cells i + o for each kernel offset o that
    exist in ``cells``. Returns the grid columns, ``value`` and
    ``n_neighbors`` (neighbours with non-zero weight), ``weighted_sum`` (L),
    ``sum_weights`` (W) and ``sum_sq_weights`` (Q).
    """
    offs = list(offsets) if offsets is not None else kernel_offsets(kernel, radius, include_self)
    if not any(dy == 0 and dx == 0 for dy, dx, _ in offs):
        offs.append((0, 0, 0.0))
    sent = (cells.select(*by, "cell_lat", "cell_lon", F.col(value).alias("_v"),
                         F.inline(_offsets_column(offs)))
            .select(*by,
                    (F.col("cell_lat") - F.col("dy")).alias("cell_lat"),
                    (F.col("cell_lon") - F.col("dx")).alias("cell_lon"),
                    "_v", "w", ((F.col("dy") == 0) & (F.col("dx") == 0)).alias("_self")))
    return (sent.groupBy(*by, "cell_lat", "cell_lon")
            .agg(F.max(F.when(F.col("_self"), F.col("_v"))).alias(value),
                 F.count_if(F.col("w") != 0).alias("n_neighbors"),
                 F.sum(F.col("w") * F.col("_v")).alias("weighted_sum"),
                 F.sum("w").alias("sum_weights"),
                 F.sum(F.col("w") * F.col("w")).alias("sum_sq_weights"))
            .filter(F.col(value).isNotNull()))


def grid_weights(cells: DataFrame, kernel: str = "queen", radius: int = 1,
                 include_self: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Weight edges (src -> dst, w) between cells of ``cells``.

    One row per ordered pair of cells within the kernel, the pair of a cell
    with itself included when ``include_self``. The candidate edges are joined
    to the cells on the destination, an equi-join shuffled on the cell key.
    """
    offs = [o for o in kernel_offsets(kernel, radius, include_self) if o[2] != 0]
    edges = (cells.select(*by, F.col("cell_lat").alias("src_lat"), F.col("cell_lon").alias("src_lon"),
                          F.inline(_offsets_column(offs)))
             .select(*by, "src_lat", "src_lon",
                     (F.col("src_lat") + F.col("dy")).alias("dst_lat"),
                     (F.col("src_lon") + F.col("dx")).alias("dst_lon"), "w"))
    targets = cells.select(*by, F.col("cell_lat").alias("dst_lat"), F.col("cell_lon").alias("dst_lon"))
    return edges.join(targets, [*by, "dst_lat", "dst_lon"], "left_semi").select(
        *by, "src_lat", "src_lon", "dst_lat", "dst_lon", "w")
