"""Maintain exact distinct customer counts per country from a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drillframe.sources.merged_table import MergedTable, read_merged_table
from drillframe.sources.runs import find_current_run
from drillframe.streaming.sinks import get_data_folder, merge_batches


def start_country_customers(
    lines: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Upsert each country's distinct customer count and invoice line count after every batch.

    Streaming queries do not support distinct counts, so the state store holds a small row per
    country and per (country, customer) pair. The rows a batch updates identify its new customers.
    The cost per batch depends only on that batch, and lines are pre-aggregated before the shuffle.
    """
    state_updates_df = (
        lines.withColumn("batch_time", F.current_timestamp())
        .groupingSets(
            [["country", "customer_id"], ["country"]], "country", "customer_id"
        )
        .agg(
            F.count("*").alias("lines_so_far"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_first_seen"),
        )
    )

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        updates_df = _compute_country_updates(batch_df)
        spark = batch_df.sparkSession
        if find_current_run(spark, get_data_folder(output)) is None:
            return updates_df
        return _aggregate_country_counts(
            updates_df.unionByName(read_country_customers(spark, output))
        )

    table = MergedTable(get_data_folder(output), ["country"], ["line_count"])
    return merge_batches(state_updates_df, table, output, drain, prepare=compute_totals)


def read_country_customers(spark: SparkSession, output: str) -> DataFrame:
    """Read each country's distinct customer count (``country_count``) and ``line_count``."""
    return read_merged_table(spark, get_data_folder(output))


def _compute_country_updates(state_updates_df: DataFrame) -> DataFrame:
    is_new_customer = F.col("is_first_seen") & F.col("customer_id").isNotNull()
    # The max is the country total, since no customer's line count can exceed it.
    return state_updates_df.groupBy("country").agg(
        F.count_if(is_new_customer).alias("country_count"),
        F.max("lines_so_far").alias("line_count"),
    )


def _aggregate_country_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("country").agg(
        F.sum("country_count").alias("country_count"),
        F.max("line_count").alias("line_count"),
    )
