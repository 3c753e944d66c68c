"""Delimited text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, field_sep: str = "\t", row_sep: str = "\n",
                    compression: str | None = None) -> None:
    """Write headerless delimited text, replacing earlier output.

    Fields are rendered with Spark's string casts and joined as they are: no quoting
    and no escaping, so every value appears exactly as stored.
    """
    line = F.concat_ws(field_sep, *[F.col(c).cast("string") for c in df.columns])
    writer = df.select(line.alias("value")).write.mode("overwrite").option("lineSep", row_sep)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def register_delimited_sink(spark: SparkSession, name: str, schema: T.StructType, location: str,
                            field_sep: str = "\t") -> None:
    """Register a typed table ``name`` over headerless delimited text at ``location``.

    Rows are inserted with ``df.write.insertInto(name, overwrite=True)``. Quoting and
    escaping are switched off, no value is trimmed, and empty strings are written as nothing.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sep = field_sep.encode("unicode_escape").decode()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"""
        CREATE TABLE {name} ({columns})
        USING csv
        OPTIONS (sep '{sep}', header 'false', quote '\\u0000', escape '\\u0000', emptyValue '', lineSep '\\n',
                 ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')
        LOCATION '{location}'""")
