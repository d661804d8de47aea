"""Distribution summaries over whole tables: histograms, densities, joint
counts, box statistics and violins.

Design for large inputs:

- Per-column edges and bandwidths come from one global aggregate, which is
  tiny and saved as a table whose size lets Spark pick the join.
- Counts are partial aggregates, so each task ships at most one row per bin.
- Every figure is computed from counted values, so the same code draws it from
  rows, each counting once, or from a table of counts (``count_table``).
- Densities are exact by default, as value counts collapse repeated values
  before the grid expansion. For continuous columns, which hardly repeat a
  value, ``steps`` shares the values out to a fine grid with a bounded error.
- Quartiles are exact without holding a group in one task: value counts are
  binned finely, the bins that hold each wanted rank are located from bin
  totals, and only the values in those bins are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.chess import finite
from gambit.operators.common import join_keys
from gambit.operators.prepare import as_double
from gambit.session import checkpoint_dir, written

SQRT_2PI = math.sqrt(2.0 * math.pi)


def long_values(df: DataFrame, cols: list[str], by: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """One row per input row and column: ``by..., keep..., column_name, x``,
    with ``x`` the value as a double; null, NaN and infinite values are left out."""
    by = by or []
    keep = keep or []
    d = df.select(*by, *keep, *[as_double(df, c).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x"))
                      for c in cols])
    return d.select(*by, *keep, F.inline(pairs)).where(finite("x"))


def _edges(stats: DataFrame) -> DataFrame:
    """Bin edges from min and max; a constant column spans min +/- 0.5."""
    const = F.col("vmin") == F.col("vmax")
    return stats.withColumns({
        "lo0": F.when(const, F.col("vmin") - 0.5).otherwise(F.col("vmin")),
        "hi0": F.when(const, F.col("vmin") + 0.5).otherwise(F.col("vmax")),
    })


def bin_index(x: Column, lo0: Column, hi0: Column, bins: int) -> Column:
    """Equal-width bin of x in [lo0, hi0]; the maximum falls in the last bin
    and a missing value has no bin (``least`` alone would skip the null)."""
    b = F.least(F.floor((x - lo0) * F.lit(bins) / (hi0 - lo0)), F.lit(bins - 1)).cast("int")
    return F.when(x.isNotNull(), b)


def column_ranges(long: DataFrame, keys: list[str]) -> DataFrame:
    return _edges(long.groupBy(*keys).agg(F.min("x").alias("vmin"), F.max("x").alias("vmax"),
                                          F.sum("cnt").alias("n")))


def histogram(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """Equal-width histogram of each column, empty bins included.

    Output: ``column_name, bin, lo, hi, n``. A column without values has no rows.
    """
    return histogram_of_counts(long_values(df, cols).withColumn("cnt", F.lit(1)), bins)


def histogram_of_counts(counted: DataFrame, bins: int = 50) -> DataFrame:
    """The histograms of ``column_name, x, cnt``."""
    edges = written(column_ranges(counted, ["column_name"]))
    counts = (counted.join(edges.select("column_name", "lo0", "hi0"), "column_name")
              .groupBy("column_name", bin_index(F.col("x"), F.col("lo0"), F.col("hi0"), bins)
                       .alias("bin"))
              .agg(F.sum("cnt").alias("n")))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    grid = edges.select("column_name", "lo0", "hi0",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo0") + F.col("bin") * width).alias("lo"),
                    (F.col("lo0") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def value_counts(long: DataFrame, keys: list[str], materialise: bool = False) -> DataFrame:
    """Rows per distinct value within each key: ``keys..., x, cnt``.

    With ``materialise`` the counts are checkpointed to the shared checkpoint
    folder, so the several small jobs that read them scan the input once.
    """
    vc = long.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("cnt"))
    if materialise:
        checkpoint_dir(long.sparkSession)
        vc = vc.checkpoint(eager=True)
    return vc


def density_of_counts(vc: DataFrame, keys: list[str], points: int, cut: float,
                      steps: int | None = None) -> DataFrame:
    """Gaussian density of value counts ``keys..., x, cnt`` within each key.

    Bandwidth and grid are those of ``kde``. With ``steps``, every value is shared
    between its two neighbours on a grid of ``steps`` steps per bandwidth, in
    proportion to how near they are. That moves no point of the curve by more than
    ``0.55 / steps**2`` of the curve's highest density, and the work no longer
    grows with the number of distinct values. Keys with fewer than two rows or a
    single value have no curve. Output: ``keys..., point, x, density``.
    """
    centre = written(vc.groupBy(*keys).agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("cnt") * F.col("x")) / F.sum("cnt")).alias("mean"),
        F.min("x").alias("vmin"), F.max("x").alias("vmax")).where("vmin < vmax"))
    off = F.col("x") - F.col("mean")
    stats = join_keys(vc, centre, keys).groupBy(*keys, "n", "vmin", "vmax").agg(
        F.sqrt(F.sum(F.col("cnt") * off * off) / (F.col("n") - 1)).alias("sd"))
    stats = written(stats.select(*keys, "n", "vmin", "vmax", (
        F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    if steps is not None:
        place = (F.col("x") - F.col("vmin")) * steps / F.col("h")
        below = F.floor(place)
        shares = F.array(F.struct(below.alias("step"), (F.col("cnt") * (1 - place + below)).alias("part")),
                         F.struct((below + 1).alias("step"), (F.col("cnt") * (place - below)).alias("part")))
        vc = (join_keys(vc, stats, keys).select(*keys, "vmin", "h", F.inline(shares))
              .groupBy(*keys, "vmin", "h", "step").agg(F.sum("part").alias("cnt"))
              .select(*keys, (F.col("vmin") + F.col("step") * F.col("h") / steps).alias("x"), "cnt"))
    lo = F.col("vmin") - F.lit(cut) * F.col("h")
    hi = F.col("vmax") + F.lit(cut) * F.col("h")
    grid = stats.select(
        *keys, "n", "h", lo.alias("glo"), hi.alias("ghi"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn(
        "gx", F.col("glo") + F.col("point") * (F.col("ghi") - F.col("glo")) / F.lit(points - 1))
    grid = written(grid.select(*keys, "point", "gx", "n", "h"))
    z = (F.col("gx") - F.col("x")) / F.col("h")
    contrib = F.col("cnt") * F.exp(F.lit(-0.5) * z * z) / (F.lit(SQRT_2PI) * F.col("n") * F.col("h"))
    return (join_keys(vc, grid, keys)
            .groupBy(*keys, "point")
            .agg(F.first("gx").alias("x"), F.sum(contrib).alias("density")))


def kde(df: DataFrame, cols: list[str], points: int = 200, cut: float = 0.0,
        steps: int | None = None) -> DataFrame:
    """Gaussian kernel density of each column with Scott's bandwidth
    ``h = sd * n^(-1/5)`` on ``points`` even steps from ``min - cut*h`` to
    ``max + cut*h``; ``steps`` as in ``density_of_counts``.
    Output: ``column_name, point, x, density``."""
    vc = value_counts(long_values(df, cols), ["column_name"], materialise=True)
    out = density_of_counts(vc, ["column_name"], points, cut, steps)
    return out.select("column_name", "point", "x", "density")


def violin_density(df: DataFrame, cols: list[str], by: str, points: int = 100,
                   cut: float = 2.0, steps: int | None = None) -> DataFrame:
    """Density of each column within each group, not scaled by group size.
    Output: ``<by>, column_name, point, x, density``."""
    vc = value_counts(long_values(df, cols, by=[by]), [by, "column_name"], materialise=True)
    out = density_of_counts(vc, [by, "column_name"], points, cut, steps)
    return out.select(by, "column_name", "point", "x", "density")


def _range_literals(row, names: list[str]) -> dict[str, tuple[float, float]]:
    """Bin edges per column from a one-row min/max aggregate, as Python numbers.
    A constant column spans min +/- 0.5; a column without values has None."""
    out = {}
    for c in names:
        lo, hi = row[f"{c}__min"], row[f"{c}__max"]
        if lo is None:
            out[c] = None
        elif lo == hi:
            out[c] = (lo - 0.5, lo + 0.5)
        else:
            out[c] = (lo, hi)
    return out


def _ranges(d: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    return _range_literals(d.agg(*aggs).first(), cols)


def _lit_bin(c: str, edge: tuple[float, float] | None, bins: int) -> Column:
    if edge is None:
        return F.lit(None).cast("int")
    return bin_index(F.col(c), F.lit(edge[0]), F.lit(edge[1]), bins)


def _mid(b: Column, edge: tuple[float, float], bins: int) -> Column:
    lo, hi = edge
    return F.lit(lo) + (b + 0.5) * F.lit((hi - lo) / bins)


def scatter_density(df: DataFrame, x: str, y: str, by: str, bins: int = 50) -> DataFrame:
    """Joint counts of two columns per group on one grid shared by all groups.

    Rows where both values are present take part; the grid spans their range
    over all groups. The edges are one small aggregate, inlined as constants,
    so the counting pass is a single scan with partial aggregation. Output:
    ``<by>, x_bin, y_bin, x_mid, y_mid, n`` for occupied cells.
    """
    return scatter_of_counts(df.select(by, as_double(df, x).alias("vx"), as_double(df, y).alias("vy"),
                                       F.lit(1).alias("cnt")), by, bins)


def scatter_of_counts(counted: DataFrame, by: str, bins: int = 50) -> DataFrame:
    """The joint counts of ``<by>, vx, vy, cnt``."""
    d = counted.where(finite("vx") & finite("vy"))
    edges = _ranges(d, ["vx", "vy"])
    if edges["vx"] is None:
        return (d.select(by, F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"),
                         F.lit(0.0).alias("x_mid"), F.lit(0.0).alias("y_mid"),
                         F.lit(0).cast("bigint").alias("n")).limit(0))
    cells = (d.groupBy(by, _lit_bin("vx", edges["vx"], bins).alias("x_bin"),
                       _lit_bin("vy", edges["vy"], bins).alias("y_bin"))
             .agg(F.sum("cnt").alias("n")))
    return cells.select(by, "x_bin", "y_bin", _mid(F.col("x_bin"), edges["vx"], bins).alias("x_mid"),
                        _mid(F.col("y_bin"), edges["vy"], bins).alias("y_mid"), "n")


def pair_grid(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Joint counts of every ordered pair of columns, the diagonal being each
    column's histogram.

    Each column is binned once with its own edges. Rows are first counted per
    combination of bins, which bounds the data to ``(bins + 1) ** len(cols)``
    cells whatever the row count; only that small table is expanded into
    column pairs. Output: ``x_column, y_column, x_bin, y_bin, x_mid, y_mid, n``.
    """
    d = df.select(*[as_double(df, c).alias(c) for c in cols])
    d = d.select(*[F.when(finite(c), F.col(c)).alias(c) for c in cols])
    edges = _ranges(d, cols)
    binned = d.select(*[_lit_bin(c, edges[c], bins).alias(c) for c in cols])
    combos = binned.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            pairs.append(F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"),
                                  F.col(a).alias("x_bin"), F.col(b).alias("y_bin")))
    cells = (combos.select("cnt", F.inline(F.array(*pairs)))
             .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
             .groupBy("x_column", "y_column", "x_bin", "y_bin")
             .agg(F.sum("cnt").alias("n")))
    return _whole_grid(cells, edges, cols, bins)


def pair_grid_of_counts(counted: DataFrame, pairs: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """The pair grid of single values ``column_name, x, cnt`` and of the values of
    two columns, ``x_column, y_column, x, y, cnt``, the earlier column first."""
    found = {r.column_name: (r.lo0, r.hi0) for r in column_ranges(counted, ["column_name"]).collect()}
    edges = {c: found.get(c) for c in cols}

    def binned(column: str, value: str) -> Column:
        return F.coalesce(*[F.when((F.col(column) == c) & finite(value), bin_index(F.col(value), F.lit(lo), F.lit(hi), bins))
                            for c, (lo, hi) in found.items()], F.lit(None).cast("int"))

    one = counted.select(F.col("column_name").alias("x_column"), F.col("column_name").alias("y_column"),
                         "x", F.col("x").alias("y"), "cnt")
    cells = (one.unionByName(pairs.select(*one.columns))
             .select("x_column", "y_column", binned("x_column", "x").alias("x_bin"), binned("y_column", "y").alias("y_bin"), "cnt")
             .where("x_bin is not null and y_bin is not null")
             .groupBy("x_column", "y_column", "x_bin", "y_bin").agg(F.sum("cnt").alias("n")))
    return _whole_grid(cells, edges, cols, bins)


def _whole_grid(cells: DataFrame, edges: dict, cols: list[str], bins: int) -> DataFrame:
    """Cells of column pairs with the mirrored pairs and the middles of their bins."""
    mirrored = cells.where(F.col("x_column") != F.col("y_column")).select(
        F.col("y_column").alias("x_column"), F.col("x_column").alias("y_column"),
        F.col("y_bin").alias("x_bin"), F.col("x_bin").alias("y_bin"), "n")
    cells = cells.unionByName(mirrored)

    def mid(axis: str) -> Column:
        out = None
        for c in cols:
            if edges[c] is None:
                continue
            m = _mid(F.col(f"{axis}_bin"), edges[c], bins)
            cond = F.col(f"{axis}_column") == c
            out = F.when(cond, m) if out is None else out.when(cond, m)
        return out if out is not None else F.lit(None).cast("double")

    return cells.select("x_column", "y_column", "x_bin", "y_bin", mid("x").alias("x_mid"),
                        mid("y").alias("y_mid"), F.col("n").cast("bigint").alias("n"))


def exact_quantiles(vc: DataFrame, keys: list[str], probs: list[float],
                    fine_bins: int = 4096) -> DataFrame:
    """Linearly interpolated quantiles from value counts ``keys..., x, cnt``.

    The quantile q of n values is the value at 0-based sorted position
    ``(n - 1) * q``, interpolating between neighbours. No group is gathered in
    one task: values are counted in ``fine_bins`` equal-width bins per group,
    the bins holding each wanted rank are found from running bin totals, and
    only the values inside those bins are ranked. Output: ``keys..., q, value``.
    """
    stats = written(vc.groupBy(*keys).agg(
        F.min("x").alias("vmin"), F.max("x").alias("vmax"), F.sum("cnt").alias("n")))
    span = F.col("vmax") - F.col("vmin")
    fb = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("vmin")) * fine_bins / span), F.lit(fine_bins - 1))
    ).cast("int")
    binned = join_keys(vc, stats.select(*keys, "vmin", "vmax"), keys).withColumn("fb", fb)
    bin_totals = binned.groupBy(*keys, "fb").agg(F.sum("cnt").alias("bc"))
    wb = Window.partitionBy(*keys).orderBy("fb").rowsBetween(Window.unboundedPreceding, 0)
    bin_totals = written(bin_totals.withColumn("b_end", F.sum("bc").over(wb))
                             .withColumn("b_start", F.col("b_end") - F.col("bc")))
    pos = (F.col("n") - 1) * F.col("q")
    targets = stats.select(*keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs]))
                           .alias("q"))
    targets = targets.select(*keys, "q", pos.alias("pos"),
                             F.explode(F.array(F.floor(pos).cast("bigint"),
                                               F.ceil(pos).cast("bigint"))).alias("rank"))
    located = written(join_keys(targets, bin_totals, keys)
                          .where((F.col("b_start") <= F.col("rank")) & (F.col("rank") < F.col("b_end")))
                          .select(*keys, "q", "pos", "rank", "fb", "b_start"))
    wanted_bins = located.select(*keys, "fb").distinct()
    in_bins = join_keys(binned, wanted_bins, keys + ["fb"], "left_semi")
    wv = Window.partitionBy(*keys, "fb").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (in_bins.withColumn("v_end", F.sum("cnt").over(wv))
              .withColumn("v_start", F.col("v_end") - F.col("cnt")))
    picked = (join_keys(ranked, located, keys + ["fb"])
              .where((F.col("b_start") + F.col("v_start") <= F.col("rank"))
                     & (F.col("rank") < F.col("b_start") + F.col("v_end")))
              .groupBy(*keys, "q")
              .agg(F.first("pos").alias("pos"), F.min("x").alias("v_lo"), F.max("x").alias("v_hi")))
    frac = F.col("pos") - F.floor(F.col("pos"))
    return picked.select(*keys, "q", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
                         .alias("value"))


def _box_table(vc: DataFrame, keys: list[str]) -> DataFrame:
    qs = exact_quantiles(vc, keys, [0.25, 0.5, 0.75])
    box = (qs.groupBy(*keys)
           .agg(*[F.max(F.when(F.col("q") == p, F.col("value"))).alias(name)
                  for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]))
    iqr = F.col("q3") - F.col("q1")
    box = written(box.withColumns({"fence_lo": F.col("q1") - 1.5 * iqr,
                                       "fence_hi": F.col("q3") + 1.5 * iqr}))
    whiskers = (join_keys(vc, box, keys)
                .groupBy(*keys)
                .agg(F.sum("cnt").alias("n"),
                     F.min(F.when(F.col("x") >= F.col("fence_lo"), F.col("x"))).alias("wlo"),
                     F.max(F.when(F.col("x") <= F.col("fence_hi"), F.col("x"))).alias("whi")))
    box = join_keys(box, whiskers, keys).withColumns({
        "whisker_lo": F.least(F.col("wlo"), F.col("q1")),
        "whisker_hi": F.greatest(F.col("whi"), F.col("q3")),
    })
    box = written(box)
    outliers = (join_keys(vc, box.select(*keys, "whisker_lo", "whisker_hi"), keys)
                .where((F.col("x") < F.col("whisker_lo")) | (F.col("x") > F.col("whisker_hi")))
                .groupBy(*keys).agg(F.sum("cnt").alias("n_outliers")))
    return (join_keys(box, outliers, keys, "left")
            .withColumn("n_outliers", F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint")))


def box_stats(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Tukey box statistics of each column within each group (null is a group).

    Output: ``<by>, column_name, n, q1, median, q3, whisker_lo, whisker_hi,
    n_outliers``. Whiskers reach the furthest values within 1.5 IQR of the box
    and never retreat inside it.
    """
    keys = [by, "column_name"]
    return box_stats_of_counts(value_counts(long_values(df, cols, by=[by]), keys, materialise=True), by)


def box_stats_of_counts(vc: DataFrame, by: str) -> DataFrame:
    """The box statistics of value counts ``<by>, column_name, x, cnt``."""
    box = _box_table(vc, [by, "column_name"])
    return box.select(by, "column_name", F.col("n").cast("bigint").alias("n"), "q1", "median",
                      "q3", "whisker_lo", "whisker_hi", "n_outliers")


def box_outliers(df: DataFrame, cols: list[str], by: str, key: str = "position_id") -> DataFrame:
    """The rows outside the whiskers of their group, one per row and column.
    Output: ``<by>, column_name, <key>, value``."""
    long = long_values(df, cols, by=[by], keep=[key])
    keys = [by, "column_name"]
    box = _box_table(value_counts(long, keys, materialise=True), keys)
    fences = written(box.select(by, "column_name", "whisker_lo", "whisker_hi"))
    return (join_keys(long, fences, [by, "column_name"])
            .where((F.col("x") < F.col("whisker_lo")) | (F.col("x") > F.col("whisker_hi")))
            .select(by, "column_name", key, F.col("x").alias("value")))
