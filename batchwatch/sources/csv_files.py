"""Tables as comma-separated text that reads back exactly as it was.

Files have a header, fields in table order and no quotes but where text needs
them.  NULL is an empty field and empty text a quoted one; quotes are doubled;
outer spaces and line breaks stay; times are UTC with microseconds.  Fields are
bound to a declared schema by position.  A field that does not spell a value of
its type becomes NULL and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NOTHING = "␜␀␜"
"""What an empty field reads as before it becomes NULL; no text may equal it."""
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def plain_number(text: Column) -> Column:
    """Number that ``text`` spells with digits, point and exponent; else NULL.

    A plain cast would also take words such as Infinity and typed literals
    such as 536365D.
    """
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _value(text: Column, kind: T.DataType, special: bool) -> Column:
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        number = plain_number(text)
        if special:
            number = F.when(text.isin("NaN", "Infinity", "-Infinity"), text.try_cast("double")).otherwise(number)
        return number.cast(kind)
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast(kind))
    return text.try_cast(kind)


def write_csv(table: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``table`` to a new folder in files of at most ``rows_per_file`` rows.

    Text with line breaks makes a file readable only from its start, so small
    files are what lets many tasks read the folder.
    """
    text = lambda f: F.date_format(f"`{f.name}`", TIME_FORMAT) if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`").cast("string")
    fields = [text(field).alias(field.name) for field in table.schema.fields]
    table.select(*fields).write.options(**DIALECT, nullValue="", maxRecordsPerFile=rows_per_file).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True, special: bool = True) -> DataFrame:
    """Read comma-separated text at ``path`` under ``schema``, every field nullable.

    Without ``multi_line`` no field may hold a line break, and large files are
    split between tasks.  ``special`` takes NaN and the infinities as numbers.
    """
    raw = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(schema))])
    fields = spark.read.schema(raw).options(**DIALECT, nullValue=NOTHING, emptyValue="", multiLine=multi_line, enforceSchema=True, mode="PERMISSIVE").csv(path)
    return fields.select(*(_value(F.col(f"_{i}"), f.dataType, special).alias(f.name) for i, f in enumerate(schema.fields)))
