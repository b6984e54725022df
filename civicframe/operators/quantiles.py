"""Exact and approximate quantiles per group, without unbounded group buffers.

Exact quantiles interpolate linearly between order statistics at position
``p * (n - 1)`` (0-based), as Spark's ``percentile`` and DuckDB's
``quantile_cont`` do.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which cannot spill: one asset type holding a third of a
100 TB table would not fit. The method here keeps every task bounded:

* Values are first reduced to ``(group, value, count)`` with map-side
  combining, so repeated values cost one row.
* A group whose distinct values fit in one task (``max_task_values``) is
  ranked directly: a window over its distinct values gives each value its rank
  range, and the target ranks are picked out.
* A larger group is narrowed first. A mergeable quantile sketch
  (``percentile_approx``) proposes a value bracket around each target rank,
  exact counts verify the bracket and count the values below it, and the
  bracket is refined until it fits in one task. Only bracket rows reach the
  final ranking, so work per task stays bounded whatever the skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.keys import drop_const_key, group_keys, join_on_keys
from civicframe.session import materialize

V = "__qv"
C = "__qc"
DEFAULT_MAX_TASK_VALUES = 2_000_000
SKETCH_GRID = 1000
SKETCH_ACCURACY = 20_000


def numeric_values(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """Keys plus the value as double, without NULL or NaN values."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*[F.col(k) for k in keys], v.cast("double").alias(V)).where(
        F.col(V).isNotNull() & ~F.isnan(F.col(V))
    )


def _interpolate(x_lo: Column, x_hi: Column, pos: Column, lo: Column, hi: Column) -> Column:
    return F.when(lo == hi, x_lo).otherwise((hi - pos) * x_lo + (pos - lo) * x_hi)


def _rank_cols(n: Column, p: float) -> tuple[Column, Column, Column]:
    pos = F.lit(float(p)) * (n - F.lit(1)).cast("double")
    return pos, F.floor(pos), F.ceil(pos)


def _direct(
    vals: DataFrame,
    gk: list[str],
    probs: Sequence[float],
    names: Sequence[str],
    stddev: str | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's distinct values in one task and pick the target ranks.

    ``totals`` names columns of ``vals`` that are summed per group on the way.
    Rows without a value count for them alone.

    With ``stddev`` the sample standard deviation is computed in the same
    pass, two-pass style: the window supplies the group mean, the final
    aggregation sums squared deviations weighted by value counts.
    """
    counted = vals.groupBy(*gk, V).agg(F.count(V).alias(C), *[F.sum(t).alias(t) for t in totals])
    w = Window.partitionBy(*gk).orderBy(V)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [
        *gk,
        V,
        C,
        *totals,
        F.sum(C).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__end"),
        F.sum(C).over(whole).alias("__n"),
    ]
    if stddev:
        cols.append((F.sum(F.col(C) * F.col(V)).over(whole) / F.sum(C).over(whole)).alias("__mean"))
    ranked = counted.select(*cols).withColumn("__start", F.col("__end") - F.col(C))
    n = F.col("__n")
    aggs = [F.first(n).alias("__n")]
    for i, p in enumerate(probs):
        _, lo, hi = _rank_cols(n, p)
        inside = lambda r: (F.col("__start") <= r) & (r < F.col("__end"))
        aggs.append(F.max(F.when(inside(lo), F.col(V))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(inside(hi), F.col(V))).alias(f"__hi{i}"))
    if stddev:
        dev = F.col(V) - F.col("__mean")
        aggs.append(F.sum(F.col(C) * dev * dev).alias("__ss"))
    picked = ranked.groupBy(*gk).agg(*aggs, *[F.sum(t).alias(t) for t in totals])
    out = [F.col(k) for k in gk]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos, lo, hi = _rank_cols(F.col("__n"), p)
        out.append(_interpolate(F.col(f"__lo{i}"), F.col(f"__hi{i}"), pos, lo, hi).alias(name))
    out += totals
    if stddev:
        out.append(
            F.when(F.col("__n") > 1, F.sqrt(F.col("__ss") / (F.col("__n") - 1))).alias(stddev)
        )
    return picked.select(*out)


def _targets(sizes: DataFrame, gk: list[str], probs: Sequence[float]) -> DataFrame:
    """One row per group and distinct target rank: the floor and ceil ranks of each prob."""
    ranks = []
    for p in probs:
        _, lo, hi = _rank_cols(F.col("__n"), p)
        ranks += [lo, hi]
    return sizes.select(*gk, "__n", F.explode(F.array_distinct(F.array(*ranks))).alias("__r"))


def _in_bracket(lo: Column, hi: Column) -> Column:
    v = F.col(V)
    return (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))


def _refine(vals: DataFrame, gk: list[str], brackets: DataFrame, max_task_values: int) -> DataFrame:
    """Narrow each (group, target rank) bracket until its distinct values fit one task.

    Each round makes two passes over the values still inside open brackets:
    a sketch pass proposing tighter bounds from a grid of approximate
    quantiles, and a count pass that verifies them exactly. A proposed bound
    is kept only if the target rank provably stays inside the bracket, so the
    result is exact whatever the sketch's error. A bracket stays open only while
    it shrinks, so the rounds end.
    """
    grid = [i / SKETCH_GRID for i in range(1, SKETCH_GRID)]
    bk = gk + ["__r"]
    v = F.col(V)
    first_round = True
    while True:
        brackets = materialize(brackets, "quantile_brackets")
        open_ = brackets.where(F.col("__open")).drop("__open")
        if open_.isEmpty():
            return brackets
        if first_round:
            first_round = False
            # All brackets still span their whole group: one sketch per group.
            sketch = vals.groupBy(*gk).agg(F.percentile_approx(V, grid, SKETCH_ACCURACY).alias("__grid"))
            prop = join_on_keys(open_, sketch, gk)
        else:
            rows = join_on_keys(vals, open_.select(*bk, "__L", "__U"), gk).where(
                _in_bracket(F.col("__L"), F.col("__U"))
            )
            sketch = rows.groupBy(*bk).agg(F.percentile_approx(V, grid, SKETCH_ACCURACY).alias("__grid"))
            prop = join_on_keys(open_, sketch, bk)
        local = (F.col("__r") - F.col("__below")) / F.col("__size")
        lo_idx = F.floor(local * SKETCH_GRID).cast("int") - 2
        hi_idx = F.ceil(local * SKETCH_GRID).cast("int") + 2
        prop = prop.select(
            *bk,
            "__L",
            "__U",
            "__below",
            "__size",
            F.when(lo_idx >= 1, F.element_at("__grid", lo_idx)).otherwise(F.col("__L")).alias("__L2"),
            F.when(hi_idx <= SKETCH_GRID - 1, F.element_at("__grid", hi_idx))
            .otherwise(F.col("__U"))
            .alias("__U2"),
        )
        rows = join_on_keys(vals, prop.select(*bk, "__L", "__U", "__L2", "__U2"), gk).where(
            _in_bracket(F.col("__L"), F.col("__U"))
        )
        counts = rows.groupBy(*bk).agg(
            F.count_if(F.col("__L2").isNotNull() & (v < F.col("__L2"))).alias("__lt"),
            F.count_if(F.col("__U2").isNull() | (v <= F.col("__U2"))).alias("__le"),
            F.approx_count_distinct(F.when(_in_bracket(F.col("__L2"), F.col("__U2")), v)).alias("__d_in"),
            F.approx_count_distinct(v).alias("__d_all"),
        )
        prop = join_on_keys(prop, counts, bk)
        lo_ok = (F.col("__below") + F.col("__lt")) <= F.col("__r")
        hi_ok = (F.col("__below") + F.col("__le")) > F.col("__r")
        lt = F.when(lo_ok, F.col("__lt")).otherwise(F.lit(0))
        new_size = F.when(hi_ok, F.col("__le")).otherwise(F.col("__size")) - lt
        distinct = F.when(lo_ok & hi_ok, F.col("__d_in")).otherwise(F.col("__d_all"))
        prop = prop.select(
            *bk,
            F.when(lo_ok, F.col("__L2")).otherwise(F.col("__L")).alias("__L"),
            F.when(hi_ok, F.col("__U2")).otherwise(F.col("__U")).alias("__U"),
            (F.col("__below") + lt).alias("__below"),
            new_size.alias("__size"),
            ((new_size < F.col("__size")) & (distinct > max_task_values)).alias("__open"),
        )
        brackets = brackets.where(~F.col("__open")).unionByName(prop)


def _bracketed_ranks(vals: DataFrame, gk: list[str], targets: DataFrame, max_task_values: int) -> DataFrame:
    """Values at target ranks of large groups by refined brackets; targets has gk, __r, __n."""
    brackets = targets.select(
        *gk,
        "__r",
        F.lit(None).cast("double").alias("__L"),
        F.lit(None).cast("double").alias("__U"),
        F.lit(0).cast("long").alias("__below"),
        F.col("__n").cast("long").alias("__size"),
        F.lit(True).alias("__open"),
    )
    brackets = _refine(vals, gk, brackets, max_task_values)
    bk = gk + ["__r"]
    rows = join_on_keys(vals, brackets.drop("__open", "__size"), gk).where(
        _in_bracket(F.col("__L"), F.col("__U"))
    )
    counted = rows.groupBy(*bk, V).agg(F.count(F.lit(1)).alias(C), F.first("__below").alias("__below"))
    w = Window.partitionBy(*bk).orderBy(V)
    ranked = counted.withColumn(
        "__end",
        F.col("__below") + F.sum(C).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).withColumn("__start", F.col("__end") - F.col(C))
    return ranked.where((F.col("__start") <= F.col("__r")) & (F.col("__r") < F.col("__end"))).select(
        *bk, F.col(V).alias("__x")
    )


def _direct_ranks(vals: DataFrame, gk: list[str], targets: DataFrame) -> DataFrame:
    """Values at target ranks of groups small enough to rank in one task."""
    counted = vals.groupBy(*gk, V).agg(F.count(F.lit(1)).alias(C))
    w = Window.partitionBy(*gk).orderBy(V)
    ranked = counted.withColumn(
        "__end", F.sum(C).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("__start", F.col("__end") - F.col(C))
    joined = join_on_keys(ranked, targets.select(*gk, "__r"), gk)
    return joined.where((F.col("__start") <= F.col("__r")) & (F.col("__r") < F.col("__end"))).select(
        *gk, "__r", F.col(V).alias("__x")
    )


def _bracketed(
    vals: DataFrame,
    gk: list[str],
    sizes: DataFrame,
    probs: Sequence[float],
    names: Sequence[str],
    max_task_values: int,
) -> DataFrame:
    """Exact quantiles of large groups by refined value brackets (see module doc)."""
    targets = _targets(sizes, gk, probs)
    at_rank = _bracketed_ranks(vals, gk, targets, max_task_values)
    return _assemble(targets, at_rank, gk, probs, names)


def _assemble(targets: DataFrame, at_rank: DataFrame, gk: list[str], probs, names) -> DataFrame:
    bk = gk + ["__r"]
    sized = join_on_keys(targets, at_rank, bk, "left")
    aggs = [F.first("__n").alias("__n")]
    for i, p in enumerate(probs):
        _, lo, hi = _rank_cols(F.col("__n"), p)
        aggs.append(F.max(F.when(F.col("__r") == lo, F.col("__x"))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(F.col("__r") == hi, F.col("__x"))).alias(f"__hi{i}"))
    picked = sized.groupBy(*gk).agg(*aggs)
    out = [F.col(k) for k in gk]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos, lo, hi = _rank_cols(F.col("__n"), p)
        out.append(_interpolate(F.col(f"__lo{i}"), F.col(f"__hi{i}"), pos, lo, hi).alias(name))
    return picked.select(*out)


def value_at_rank(
    vals: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    max_task_values: int = DEFAULT_MAX_TASK_VALUES,
) -> DataFrame:
    """Exact order statistics: per group, the value at each 0-based ascending rank.

    ``vals`` holds the keys and the double value column ``V`` (see
    ``numeric_values``); ``targets`` holds the keys and ``__r``, any number of
    ranks per group. Returns the target rows with the value as ``__x``.
    Groups too wide for one task are narrowed by bracket refinement.
    """
    gk = list(keys)
    sizes = vals.groupBy(*gk).agg(F.count(F.lit(1)).alias("__n"), F.approx_count_distinct(V).alias("__d"))
    widest = sizes.agg(F.max("__d")).first()[0]
    tgt = join_on_keys(targets, sizes.select(*gk, "__n", "__d"), gk)
    if widest is None or widest <= max_task_values:
        picked = _direct_ranks(vals, gk, tgt)
    else:
        small = sizes.where(F.col("__d") <= max_task_values).select(*gk)
        large = sizes.where(F.col("__d") > max_task_values).select(*gk)
        picked = _direct_ranks(
            join_on_keys(vals, small, gk, "left_semi"), gk, join_on_keys(tgt, small, gk, "left_semi")
        ).unionByName(
            _bracketed_ranks(
                join_on_keys(vals, large, gk, "left_semi"),
                gk,
                join_on_keys(tgt, large, gk, "left_semi"),
                max_task_values,
            )
        )
    return join_on_keys(targets, picked, gk + ["__r"], "left")


def widest_group(df: DataFrame, keys: Sequence[str], value: str | Column) -> int:
    """Approximate largest number of distinct values in any group (0 if no values).

    Later passes over a subset of the same rows never have wider groups, so
    iterative jobs measure once and pass the result as ``distinct_bound``.
    """
    df, gk = group_keys(df, keys)
    vals = numeric_values(df, gk, value)
    widest = vals.groupBy(*gk).agg(F.approx_count_distinct(V).alias("__d")).agg(F.max("__d")).first()[0]
    return int(widest or 0)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    max_task_values: int = DEFAULT_MAX_TASK_VALUES,
    extra_aggs: dict[str, Callable[[Column], Column]] | None = None,
    distinct_bound: int | None = None,
    stddev: str | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group that has at least one non-NULL value, with the
    keys (NULL keys form their own group) and one double column per prob.
    An empty ``keys`` list gives one row for the whole table.

    One small job measures the groups (rows and approximate distinct values);
    groups whose distinct values fit ``max_task_values`` are ranked directly
    and larger ones are narrowed by bracket refinement first.

    ``extra_aggs`` maps output names to functions of the (double, non-NULL)
    value column, e.g. ``{"stddev": F.stddev_samp}``; they are computed in the
    same aggregation that measures the groups.

    ``stddev`` names an extra output column with the sample standard
    deviation (NULL for one value), computed without another pass when the
    groups are ranked directly.

    ``distinct_bound`` states a known upper bound on distinct values per group
    (ages in whole years, say). When it fits one task the measuring job is
    skipped and the plan stays lazy.
    """
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    df, gk = group_keys(df, keys)
    vals = numeric_values(df, gk, value)
    extra = [fn(F.col(V)).alias(name) for name, fn in (extra_aggs or {}).items()]
    sizes = vals.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("__n"), F.approx_count_distinct(V).alias("__d"), *extra
    )

    def finish(result: DataFrame) -> DataFrame:
        if extra_aggs:
            result = join_on_keys(result, sizes.select(*gk, *extra_aggs), gk)
        return result if keys else drop_const_key(result)

    if distinct_bound is not None and distinct_bound <= max_task_values:
        return finish(_direct(vals, gk, probs, names, stddev))
    widest = sizes.agg(F.max("__d")).first()[0]
    if widest is None or widest <= max_task_values:
        return finish(_direct(vals, gk, probs, names, stddev))
    small = sizes.where(F.col("__d") <= max_task_values).select(*gk)
    large = sizes.where(F.col("__d") > max_task_values).select(*gk, "__n")
    direct = _direct(join_on_keys(vals, small, gk, "left_semi"), gk, probs, names, stddev)
    bracketed = _bracketed(
        join_on_keys(vals, large.select(*gk), gk, "left_semi"), gk, large, probs, names, max_task_values
    )
    if stddev:
        spread = vals.groupBy(*gk).agg(F.stddev_samp(V).alias(stddev))
        bracketed = join_on_keys(bracketed, join_on_keys(spread, large.select(*gk), gk, "left_semi"), gk)
    return finish(direct.unionByName(bracketed))


def exact_quantiles_and_totals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    totals: dict[str, Column],
    max_task_values: int = DEFAULT_MAX_TASK_VALUES,
) -> DataFrame:
    """``exact_quantiles`` plus sums over each group's rows, without joining the two.

    ``totals`` maps output names to whole-number expressions over a row. Groups
    without a value are returned as well, with NULL quantiles.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    rows = df.select(*keys, F.when(~F.isnan(v), v).alias(V), *[c.cast("bigint").alias(name) for name, c in totals.items()])
    if widest_group(df, keys, value) <= max_task_values:
        return _direct(rows, keys, probs, names, totals=list(totals))
    sums = rows.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in totals])
    found = exact_quantiles(df, keys, value, probs, names, max_task_values)
    return join_on_keys(sums, found, keys, "left").select(*keys, *names, *totals)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with bounded memory (``percentile_approx``).

    Each result is a value of the group whose rank is within ``n / accuracy``
    of the target rank; values are not interpolated. Also returns ``n``.
    """
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    df, gk = group_keys(df, keys)
    vals = numeric_values(df, gk, value)
    q = F.percentile_approx(V, list(probs), accuracy)
    out = vals.groupBy(*gk).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    out = out.select(*gk, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
    return out if keys else drop_const_key(out)
