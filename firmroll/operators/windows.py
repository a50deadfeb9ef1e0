"""Window operations for keys that each fit in one task; see ``skew`` for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


class Windows:
    """Regular windows partitioned by ``keys``. Any ``order_by`` must have no ties within a key."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def count_distinct(self, value: Column | str) -> Column:
        """Return an aggregate expression that counts a key's distinct non-null values."""
        return F.size(F.collect_set(value)).cast("bigint")

    def in_groups(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        having: Column,
        **aggregates: Column
    ) -> DataFrame:
        """Add per-group ``aggregates`` and keep the rows of groups that satisfy ``having``.

        Rows are grouped by the keys and ``group_cols``, none of which may be null.
        """
        group_window = Window.partitionBy(*self.keys, *group_cols)
        agg_cols = {name: expr.over(group_window) for name, expr in aggregates.items()}
        return rows.withColumns(agg_cols).filter(having)

    def look_back(
        self,
        rows: DataFrame,
        order_by: Order,
        max_lag: int,
        build_columns: WindowColumns,
    ) -> DataFrame:
        """Add ``build_columns(window)``, whose frames span at most ``max_lag`` preceding rows."""
        return rows.withColumns(build_columns(self._window(order_by)))

    def running_sum(self, rows: DataFrame, order_by: Order, value: Column) -> DataFrame:
        """Add the cumulative sum (``running``) and total (``overall``) of ``value`` per key."""
        return rows.withColumns(self._sums(value, self._window(order_by)))

    def _window(self, order_by: Order, *partition_cols: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(*order_by)

    @staticmethod
    def _sums(value: Column, window: WindowSpec) -> dict[str, Column]:
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "running": F.sum(value).over(running_frame),
            "overall": F.sum(value).over(full_frame),
        }
