"""Rolling baselines for comparing each value in a series with the preceding values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrailingBaseline:
    """Rolling mean and sample standard deviation of the ``size`` values preceding each row.

    Long series are partitioned into slices of ``slice_width`` positions and processed in parallel.
    Only the first ``size`` rows of a slice depend on earlier slices, and only on their last
    ``size`` rows, so only these boundary rows need a second pass partitioned by series.

    Attributes:
        keys: Columns that identify a series.
        position: Integer ordering column, unique within a series.
        value: Measurement column, which must not contain nulls.
    """

    keys: Sequence[str]
    position: str
    value: str
    size: int
    slice_width: int = 100_000

    def within_slices(self, df: DataFrame) -> DataFrame:
        """Add ``is_edge``, ``baseline_mean`` and ``baseline_stddev``, computed per slice.

        The baseline is null for rows with fewer than ``size`` preceding rows in their slice.
        """
        slice_no = F.floor(F.col(self.position) / self.slice_width)
        slice_window = Window.partitionBy(*self.keys, "slice_no").orderBy(self.position)
        is_near_start = F.lag(self.position, self.size).over(slice_window).isNull()
        is_near_end = F.lead(self.position, self.size).over(slice_window).isNull()
        sliced_df = df.withColumn("slice_no", slice_no).withColumn(
            "is_edge", is_near_start | is_near_end
        )
        return self._with_baseline(sliced_df, slice_window).drop("slice_no")

    def across_slices(self, sliced_df: DataFrame) -> DataFrame:
        """Return the rows that ``within_slices`` left without a baseline, with it filled in.

        The baseline stays null for the first ``size`` rows of a series. Reads only boundary rows.
        """
        series_window = Window.partitionBy(*self.keys).orderBy(self.position)
        boundary_df = sliced_df.filter("is_edge").withColumn(
            "is_open", F.col("baseline_mean").isNull()
        )
        return (
            self._with_baseline(boundary_df, series_window)
            .filter("is_open")
            .drop("is_open")
        )

    def last_rows(self, sliced_df: DataFrame) -> DataFrame:
        """Return the last ``size`` rows per series, the lookback window for the next row."""
        descending_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(self.position)
        )
        return (
            sliced_df.filter("is_edge")
            .withColumn("from_end", F.row_number().over(descending_window))
            .filter(F.col("from_end") <= self.size)
            .select(*self.keys, self.position, self.value)
        )

    def _with_baseline(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(-self.size, -1)
        has_full_window = F.lag(self.position, self.size).over(window).isNotNull()
        stddev = F.stddev_samp(self.value).over(trailing_window)
        # Use the previous value for constant windows to avoid floating-point error in the mean.
        mean = F.when(stddev == 0, F.lag(self.value).over(window)).otherwise(
            F.avg(self.value).over(trailing_window)
        )
        return df.withColumns(
            {
                "baseline_mean": F.when(has_full_window, mean),
                "baseline_stddev": F.when(has_full_window, stddev),
            }
        )
