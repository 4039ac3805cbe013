"""Jobs that load the landing feeds under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwatch.jobs.common import batched_feed
from batchwatch.sources import feeds
from batchwatch.sources.csv_files import read_csv


def load_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor feed with event time named and the fifteen measurements."""
    return feeds.load_feed(spark, data_dir, "metropt3")


def load_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter feed with parsed event time and numeric values."""
    return feeds.load_feed(spark, data_dir, "household")


def load_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop feed with numeric invoice numbers and text kept as delivered."""
    return feeds.load_feed(spark, data_dir, "onlineretail")


def load_batched(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "onlineretail",
    size: int = 100,
    max_batches: int = 200,
) -> DataFrame:
    """A feed chosen by name, cut into batches, first ``max_batches`` kept."""
    batched = batched_feed(spark, data_dir, dataset, size, max_batches)
    cols = [c for c in batched.columns if c not in ("batch_id", "row_idx")]
    return batched.select("batch_id", "row_idx", *cols)


# Declared schema of meter lines kept as comma-separated text: ids, date and
# time text, and the seven values as numbers.
METER_CSV_SCHEMA = feeds.T.StructType(
    [
        feeds.T.StructField("line_no", feeds.T.LongType()),
        feeds.T.StructField("meter_id", feeds.T.LongType()),
        feeds.T.StructField("reading_date", feeds.T.StringType()),
        feeds.T.StructField("reading_time", feeds.T.StringType()),
        *[feeds.T.StructField(v, feeds.T.DoubleType()) for v in feeds.METER_VALUES],
    ]
)


def read_meter_csv(spark: SparkSession, path: str) -> DataFrame:
    """Meter lines from comma-separated text; unparsable values become NULL."""
    return read_csv(spark, path, METER_CSV_SCHEMA, multi_line=False, special=False)


# Reference SQL (DuckDB) of the retail loader.
LOAD_RETAIL_SQL = (
    "SELECT line_no, TRY_CAST(invoice_no AS DOUBLE) AS invoice_no, stock_code, description, quantity, "
    "invoice_ts AS event_ts, unit_price, country FROM retail_lines"
)
