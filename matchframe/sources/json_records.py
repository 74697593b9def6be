"""JSON Lines exports for web clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.sources.files import FilePath


def write_records(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields, and overwrite the previous export."""
    FilePath(rows.sparkSession, path).check_replaceable()
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export using ``schema``, keeping each record's raw JSON in ``json_record``."""
    records_df = spark.read.text(path).select(
        F.from_json("value", schema, {"mode": "FAILFAST"}).alias("record"),
        F.col("value").alias("json_record"),
    )
    return records_df.select("record.*", "json_record")
