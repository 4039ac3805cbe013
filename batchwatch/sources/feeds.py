"""The three landing feeds, read under declared schemas.

* ``metropt3``: compressor sensor telemetry (``sensor_readings``), ordered by
  arrival (``ingest_ts``, then ``reading_id``), 15 numeric measurements.
* ``household``: household meter lines as text (``meter_readings``), ordered
  by ``line_no``; date and time text become one event time and the seven
  value columns become numbers.
* ``onlineretail``: shop invoice lines (``retail_lines``), ordered by
  ``line_no``; three numeric and three text columns are profiled.

Every field is nullable.  Unparsable text becomes NULL instead of failing the
job, using ``try_`` functions so session settings stay untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.sources.csv_files import plain_number, read_csv

SENSOR_MEASURES = (
    "tp2",
    "tp3",
    "h1",
    "dv_pressure",
    "reservoirs",
    "oil_temperature",
    "motor_current",
    "comp",
    "dv_eletric",
    "towers",
    "mpg",
    "lps",
    "pressure_switch",
    "oil_level",
    "caudal_impulses",
)
METER_VALUES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
RETAIL_NUMERIC = ("invoice_no", "quantity", "unit_price")
RETAIL_TEXT = ("stock_code", "description", "country")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSOR_SCHEMA = _schema(
    ("reading_id", T.LongType()),
    ("unit_id", T.LongType()),
    ("reading_ts", T.TimestampType()),
    ("ingest_ts", T.TimestampType()),
    *[(m, T.DoubleType()) for m in SENSOR_MEASURES],
)
METER_SCHEMA = _schema(
    ("line_no", T.LongType()),
    ("meter_id", T.LongType()),
    ("reading_date", T.StringType()),
    ("reading_time", T.StringType()),
    *[(v, T.StringType()) for v in METER_VALUES],
)
RETAIL_SCHEMA = _schema(
    ("line_no", T.LongType()),
    ("invoice_no", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.DoubleType()),
    ("invoice_ts", T.TimestampType()),
    ("unit_price", T.DoubleType()),
    ("customer_id", T.StringType()),
    ("country", T.StringType()),
)
VERDICT_SCHEMA = _schema(
    ("run_id", T.LongType()),
    ("dataset", T.StringType()),
    ("batch_size", T.IntegerType()),
    ("step", T.IntegerType()),
    ("error_type", T.IntegerType()),
    ("ground_truth", T.IntegerType()),
    ("predictions", T.IntegerType()),
    ("train_time", T.DoubleType()),
    ("test_time", T.DoubleType()),
    ("total_time", T.DoubleType()),
    ("batch_time", T.LongType()),
)

TABLE_SCHEMAS = {
    "sensor_readings": SENSOR_SCHEMA,
    "meter_readings": METER_SCHEMA,
    "retail_lines": RETAIL_SCHEMA,
    "verdict_log": VERDICT_SCHEMA,
}

# Day-first date and 24-hour time; one or two digits for day, month and hour.
METER_TIME_FORMAT = "d/M/yyyy H:mm:ss"


def read_table(spark: SparkSession, data_dir: str, name: str, kind: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema.

    The table is the file or folder ``<name>.<kind>``, Parquet or CSV.  Only
    shop lines hold text with line breaks; other CSV files are split.
    """
    if kind == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", TABLE_SCHEMAS[name], multi_line=name == "retail_lines")
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parse_day_first(date_text, time_text):
    """Day-first date and time text to a UTC instant; NULL if not a real date."""
    text = F.concat_ws(" ", date_text, time_text, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit(METER_TIME_FORMAT + " X"))
    return F.when(date_text.isNotNull() & time_text.isNotNull(), parsed)


def load_sensor(raw: DataFrame) -> DataFrame:
    """Sensor feed: keep ids and arrival time, name the event time ``event_ts``."""
    return raw.select(
        "reading_id",
        "unit_id",
        F.col("reading_ts").alias("event_ts"),
        "ingest_ts",
        *[F.col(m).cast("double").alias(m) for m in SENSOR_MEASURES],
    )


def load_meter(raw: DataFrame) -> DataFrame:
    """Meter feed: merge date and time into ``event_ts``, parse values."""
    return raw.select(
        "line_no",
        "meter_id",
        parse_day_first(F.col("reading_date"), F.col("reading_time")).alias("event_ts"),
        *[plain_number(F.col(v)).alias(v) for v in METER_VALUES],
    )


def load_retail(raw: DataFrame) -> DataFrame:
    """Retail feed: numeric invoice number, no customer, ``event_ts``; text as delivered."""
    return raw.select(
        "line_no",
        plain_number(F.col("invoice_no")).alias("invoice_no"),
        "stock_code",
        "description",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("invoice_ts").alias("event_ts"),
        F.col("unit_price").cast("double").alias("unit_price"),
        "country",
    )


@dataclass(frozen=True)
class FeedSpec:
    """How a named feed is read, ordered and profiled."""

    dataset: str
    table: str
    loader: Callable[[DataFrame], DataFrame]
    order_cols: tuple[str, ...]
    numeric_cols: tuple[str, ...]
    text_cols: tuple[str, ...]
    time_col: str = "event_ts"
    error_types: tuple[int, ...] = (0, 1, 2, 3)
    copies_possible: bool = False

    @property
    def profiled(self) -> tuple[tuple[str, str], ...]:
        """Profiled columns with their kind, in table order."""
        kinds = {c: "numeric" for c in self.numeric_cols}
        kinds.update({c: "text" for c in self.text_cols})
        order = [c for c in self.column_order if c in kinds]
        return tuple((c, kinds[c]) for c in order)

    @property
    def column_order(self) -> tuple[str, ...]:
        if self.dataset == "onlineretail":
            return ("invoice_no", "stock_code", "description", "quantity", "unit_price", "country")
        return self.numeric_cols + self.text_cols


FEEDS: dict[str, FeedSpec] = {
    "metropt3": FeedSpec(
        dataset="metropt3",
        table="sensor_readings",
        loader=load_sensor,
        order_cols=("ingest_ts", "reading_id"),
        numeric_cols=SENSOR_MEASURES,
        text_cols=(),
        copies_possible=True,
    ),
    "household": FeedSpec(
        dataset="household",
        table="meter_readings",
        loader=load_meter,
        order_cols=("line_no",),
        numeric_cols=METER_VALUES,
        text_cols=(),
    ),
    "onlineretail": FeedSpec(
        dataset="onlineretail",
        table="retail_lines",
        loader=load_retail,
        order_cols=("line_no",),
        numeric_cols=RETAIL_NUMERIC,
        text_cols=RETAIL_TEXT,
        error_types=(0, 1, 2, 3, 4, 5),
    ),
}


def feed_spec(dataset: str) -> FeedSpec:
    """The spec of a feed by name; an unknown name is an error."""
    try:
        return FEEDS[dataset]
    except KeyError:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(FEEDS)}") from None


def load_feed(spark: SparkSession, data_dir: str, dataset: str, kind: str = "parquet") -> DataFrame:
    """Read and load a feed by name (``metropt3``, ``household``, ``onlineretail``)."""
    spec = feed_spec(dataset)
    return spec.loader(read_table(spark, data_dir, spec.table, kind))
