"""Prefix scans over ordered rows without a per-key or global single-partition window.

A plain ``max(x).over(Window.partitionBy(key).orderBy(pos))`` sorts every row of a key in one
task, so one hot key (a huge dump file, a busy trading pair) lands on one executor.  Here rows
are cut into chunks of at most ``width`` consecutive positions; the window runs per
``(key, chunk)``, and what earlier chunks contribute is a carry computed on the much smaller
table of per-chunk maxima, recursively, so no task ever holds more than ``width`` positions of
any level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.plans.sizing import bounded_broadcast
from tally.plans.storage import cut_lineage

DEFAULT_WIDTH = 1 << 16


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: Column,
    out: str,
    *,
    inclusive: bool = True,
    width: int = DEFAULT_WIDTH,
    levels: int = 1,
    adaptive: bool = False,
    density: DataFrame | None = None,
) -> DataFrame:
    """Add column ``out``: the max of ``value`` over rows of the same ``keys`` up to ``pos``.

    ``inclusive`` takes rows with position ``<= pos`` (else ``< pos``).  ``value`` may be any
    orderable type, nulls ignored; a struct whose first field is the position turns the max
    into "the latest marked row".  ``pos`` must be a non-negative integer column that is unique
    within a key when ``inclusive`` is false.  ``width`` bounds the rows per window partition
    (positions unique within a key); ``levels`` is the recursion depth; ``adaptive`` sizes chunks per key (see above)
    from ``density`` (``keys`` and ``pos`` columns; ``df`` itself by default).  The sizes only
    shape the chunks, never the result, so ``density`` may be a cheaper superset such as the
    rows before deduplication.
    """
    return running_maxes(
        df,
        keys,
        pos,
        [(out, value, inclusive)],
        width=width,
        levels=levels,
        adaptive=adaptive,
        density=density,
    )


def running_maxes(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    specs: Sequence[tuple[str, Column, bool]],
    *,
    width: int = DEFAULT_WIDTH,
    levels: int = 1,
    adaptive: bool = False,
    density: DataFrame | None = None,
) -> DataFrame:
    """Several running maxima in one scan: ``specs`` is ``[(out, value, inclusive), ...]``.

    All maxima share one sort per chunk, one per-chunk aggregate and one carry, so adding a
    second maximum costs a column, not another pass over the input.
    """
    if width < 1 or levels < 1:
        raise ValueError("width and levels must be positive")
    keys = list(keys)
    tag = "_".join(out for out, _, _ in specs)
    chunk = f"__chunk_{tag}"
    vals = {out: f"__value_{out}" for out, _, _ in specs}
    locals_ = {out: f"__local_{out}" for out, _, _ in specs}
    carries = {out: f"__carry_{out}" for out, _, _ in specs}

    staged = df
    for out, value, _ in specs:
        staged = staged.withColumn(vals[out], value)
    if adaptive:
        lo, step = f"__lo_{tag}", f"__step_{tag}"
        spans = (density if density is not None else df).groupBy(*keys).agg(
            F.min(pos).alias(lo),
            F.greatest(
                F.lit(1),
                F.ceil(
                    (F.max(pos).cast("double") - F.min(pos).cast("double") + 1.0)
                    * F.lit(float(width))
                    / F.count(F.lit(1))
                ),
            ).alias(step),
        )
        # One row per key: checkpointed once, then broadcast if its size allows.
        staged = (
            staged.join(bounded_broadcast(cut_lineage(spans)), on=keys)
            .withColumn(chunk, F.floor((F.col(pos) - F.col(lo)) / F.col(step)))
            .drop(lo, step)
        )
    else:
        staged = staged.withColumn(chunk, F.floor(F.col(pos) / F.lit(width)))

    ordered = Window.partitionBy(*keys, chunk).orderBy(pos)
    with_local = staged
    for out, _, inclusive in specs:
        frame_end = Window.currentRow if inclusive else -1
        w_local = ordered.rowsBetween(Window.unboundedPreceding, frame_end)
        with_local = with_local.withColumn(locals_[out], F.max(vals[out]).over(w_local))

    per_chunk = staged.groupBy(*keys, chunk).agg(*[F.max(v).alias(v) for v in vals.values()])
    if levels > 1:
        carried = running_maxes(
            per_chunk,
            keys,
            chunk,
            [(carries[out], F.col(vals[out]), False) for out, _, _ in specs],
            width=width,
            levels=levels - 1,
        )
    else:
        w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        carried = per_chunk
        for out, _, _ in specs:
            carried = carried.withColumn(carries[out], F.max(vals[out]).over(w_chunks))
    carried = carried.select(*keys, chunk, *carries.values())

    joined = with_local.join(carried, on=[*keys, chunk], how="left")
    for out, _, _ in specs:
        joined = joined.withColumn(out, F.greatest(F.col(locals_[out]), F.col(carries[out])))
    return joined.drop(chunk, *vals.values(), *locals_.values(), *carries.values())
