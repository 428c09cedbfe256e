"""Create small DataFrames from inline data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

InlineData = Iterable[Sequence] | Mapping[str, Sequence]


def create_dataframe(spark: SparkSession, data: InlineData, schema: str) -> DataFrame:
    """Create a DataFrame from rows in schema order, or from a mapping of column names to values.

    Using Arrow gives Spark an accurate size estimate and avoids launching Python tasks.
    """
    struct_type = StructType.fromDDL(schema)
    if isinstance(data, Mapping):
        if set(data) != set(struct_type.names):
            raise ValueError(
                f"expected the columns {struct_type.names}, got {list(data)}"
            )
        columns = [list(data[name]) for name in struct_type.names]
    else:
        rows = list(data)
        if any(len(row) != len(struct_type) for row in rows):
            raise ValueError(
                f"every row needs one value for each of {struct_type.names}"
            )
        columns = [[row[index] for row in rows] for index in range(len(struct_type))]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
