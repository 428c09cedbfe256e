"""Schemas and a reader for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

# Trip log channels, in table column order.
TRIP_CHANNELS = tuple("""
    trippull_max tripoutslips tripcfill tripnum tripoverpull tripexpfill hkld_max numtrpcxns
    hkld_avg depth standstogo standsdone swab diamatbit pit_tripin jointsdone tripcexpfill
    inslips_status tripreamflag flowoutpc pit_tripout tripfill trippvt triprun_max editflag
    jointstogo triprun_avg tripexppvt hkld_min trippull_avg surge rigactivitycode tripexphkld
    tripinslips flowout blockcomp
    """.split())

SCHEMAS = {
    "well_log_files": "file_path string, well_id bigint, modified_at timestamp, xml_text string",
    "well_csv_files": "file_path string, well_id bigint, csv_text string",
    "trip_samples": (
        "sample_id bigint, well_id bigint, loaded_at timestamp, sample_time timestamp, "
        + ", ".join(f"{channel} double" for channel in TRIP_CHANNELS)
    ),
    "rig_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_time timestamp, time_type int, "
        "msg_key binary, msg_value binary"
    ),
    "sensor_readings": "id bigint, temperature double, pressure double, fault bigint",
    "sensor_new": "id bigint, temperature double, pressure double",
    "drilling_records": (
        "id bigint, spp bigint, rop bigint, torque bigint, mud_weight double, failure bigint"
    ),
    "drilling_new": "id bigint, spp bigint, rop bigint, torque bigint, mud_weight double",
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, unit_price decimal(12,3), customer_id bigint, country string"
    ),
    "retail_files": "file_path string, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
