"""Skew-aware trailing and running windows that split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchframe.functions.documents import LOSSLESS_JSON_OPTIONS
from matchframe.operators.skew import HotKeys, find_hot_keys, hash_sample_filter
from matchframe.operators.versions import top_per_group
from matchframe.sources.workspace import materialize

# Sort order within a block: rows carried over from earlier blocks precede the block's own rows.
_OPENING_TOTALS, _LEAD_IN, _OWN = 0, 1, 2
_MIN_SAMPLES_PER_BLOCK = 16


class SkewAwareWindow:
    """Compute ordered window aggregates per key while mitigating data skew.

    A regular key is one window partition. A hot key is range-partitioned into blocks that run in
    separate tasks. Each block receives state from the preceding blocks (overlap rows for a trailing
    window, one row of totals for a running sum), so results match those of a standard window::

        history = SkewAwareWindow(game_log, ["team_id"], ["game_date", "game_id"], lookback=9)
        window = history.trailing(["win"])
        form = history.with_columns({"wins": F.sum("win").over(window)})

    The last ``order`` column must be unique within a key. Aggregates must ignore nulls and use only the
    columns declared for their window; a column cannot be declared for both window types. Pass only the
    required columns: input with hot keys is materialized because it is read several times.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
    ):
        self._key = list(key)
        self._order = list(order)
        self._lookback = lookback
        self._hot = find_hot_keys(rows, key, self._order[-1:])
        self._carried: list[DataFrame] = []
        self._rows = rows
        if self._hot:
            self._rows = materialize(rows)
            block_id = F.when(
                self._hot.contain(*key), self._block_number(self._hot)
            ).otherwise(0)
            self._rows = self._rows.withColumns(
                {"_block": block_id, "_origin": F.lit(_OWN)}
            )

    def trailing(
        self, columns: Sequence[str], include_current: bool = True
    ) -> WindowSpec:
        """Return a sliding window starting ``lookback`` rows before the current row, for any aggregate of ``columns``."""
        if self._hot:
            newest_first = [F.desc(name) for name in self._order]
            block_tails = top_per_group(
                self._hot_rows(),
                [*self._key, "_block"],
                newest_first,
                self._lookback,
                "_age",
            )
            next_block = (F.col("_block") + 1).alias("_block")
            overlap_rows = block_tails.select(
                *self._key, *self._order, *columns, next_block
            )
            self._carried.append(overlap_rows.withColumn("_origin", F.lit(_LEAD_IN)))
        return self._window([]).rowsBetween(
            -self._lookback, 0 if include_current else -1
        )

    def running(
        self,
        columns: Sequence[str],
        per: Sequence[str] = (),
        include_current: bool = True,
        maxima: Sequence[str] = (),
    ) -> WindowSpec:
        """Return a cumulative window by key and ``per``, for the sum of ``columns`` and the max of ``maxima``."""
        if self._hot:
            partition_columns = [*self._key, *per]
            aggregates = {
                **{name: F.sum(name) for name in columns},
                **{name: F.max(name) for name in maxima},
            }
            blocks = self._hot_rows().groupBy(*partition_columns, "_block")
            block_totals = blocks.agg(
                *[expr.alias(name) for name, expr in aggregates.items()]
            )
            prior_window = (
                Window.partitionBy(*partition_columns)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            opening_totals = block_totals.withColumns(
                {name: expr.over(prior_window) for name, expr in aggregates.items()}
            )
            self._carried.append(
                opening_totals.withColumn("_origin", F.lit(_OPENING_TOTALS))
            )
        return self._window(per).rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )

    def with_columns(self, columns: dict[str, Column]) -> DataFrame:
        """Return the input rows with ``columns`` evaluated over this instance's windows."""
        df = self._rows
        for carryover_rows in self._carried:
            df = df.unionByName(carryover_rows, allowMissingColumns=True)
        df = df.withColumns(columns)
        return (
            df.filter(F.col("_origin") == _OWN).drop("_block", "_origin")
            if self._hot
            else df
        )

    def _window(self, per: Sequence[str]) -> WindowSpec:
        if self._hot:
            return Window.partitionBy(*self._key, "_block", *per).orderBy(
                "_origin", *self._order
            )
        return Window.partitionBy(*self._key, *per).orderBy(*self._order)

    def _hot_rows(self) -> DataFrame:
        return self._rows.filter(self._hot.contain(*self._key))

    def _block_number(self, hot_keys: HotKeys) -> Column:
        """Return the number of block boundaries that precede each row, using binary search.

        Boundaries are taken at regular intervals from each hot key's sampled rows. They are at least
        ``lookback`` samples apart, so a trailing window extends into at most one preceding block.
        ``hot_keys.piece_rows`` bounds the number of boundaries regardless of table size.
        """
        sort_columns = [*self._key, *self._order]
        samples_per_block = max(self._lookback, _MIN_SAMPLES_PER_BLOCK)
        is_sampled = hot_keys.contain(*self._key) & hash_sample_filter(
            max(1, hot_keys.piece_rows // samples_per_block), self._order[-1:]
        )
        samples = self._rows.filter(is_sampled).select(sort_columns)
        sample_rank = F.dense_rank().over(
            Window.partitionBy(*self._key).orderBy(*self._order)
        )
        boundary_rows = samples.withColumn("_position", sample_rank).filter(
            F.col("_position") % samples_per_block == 0
        )
        sorted_boundaries = F.sort_array(F.collect_set(F.struct(*sort_columns)))
        boundaries_json, num_boundaries = boundary_rows.agg(
            F.to_json(sorted_boundaries, LOSSLESS_JSON_OPTIONS),
            F.size(sorted_boundaries),
        ).first()

        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(samples.schema), LOSSLESS_JSON_OPTIONS
        )
        steps = F.lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])

        def advance_search(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(boundaries, index + step) < F.struct(*sort_columns),
                index + step,
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance_search)


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order``, using a skew-aware window."""
    history = SkewAwareWindow(rows.withColumn(output_column, F.lit(1)), key, order)
    window = history.running([output_column])
    return history.with_columns(
        {output_column: F.sum(output_column).over(window).cast("int")}
    )
