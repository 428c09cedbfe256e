"""Order and rank rows without moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# With 64 bands per power of two, all positive 64-bit integers fit into about 4,000 bands.
_BANDS_PER_DOUBLING = 64


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, numbered by ``row_no``.

    Each task keeps only its local top N rows, which avoids a full sort or shuffle.
    """
    ordering = [F.asc_nulls_last(name) for name in order_by]
    row_no = F.row_number().over(Window.orderBy(*ordering))
    return df.orderBy(*ordering).limit(limit).select(row_no.alias("row_no"), "*")


def rank_descending(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by a positive integer column in descending order; ties share a rank.

    Only distinct values are ranked. They are bucketed into logarithmic bands, ranked within each
    band and offset by the number of rows in higher bands. ``df`` is scanned three times.
    """
    band = F.floor(F.log2(count_col) * _BANDS_PER_DOUBLING).alias("band")
    band_sizes = df.groupBy(band).agg(F.count("*").alias("size"))
    band_offset = F.aggregate(
        F.filter("bands", lambda x: x["band"] > F.col("band")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x["size"],
    )
    band_window = Window.partitionBy("band").orderBy(F.desc(count_col))
    higher_in_band = F.sum("ties").over(band_window) - F.col("ties")
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
        .withColumn("higher_in_band", higher_in_band)
        .withColumn(
            "bands", band_sizes.agg(F.collect_list(F.struct("band", "size"))).scalar()
        )
        .select(count_col, (band_offset + F.col("higher_in_band") + 1).alias(rank_col))
    )
    return df.join(ranks, count_col).select(*df.columns, rank_col)
