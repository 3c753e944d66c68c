"""Book orders written as space-delimited text: ``id name book price [extra ...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import first_failure, parse_decimal, parse_integer, split_once

ORDER_COLUMNS = ["line_id", "id", "name", "book", "price"]
ORDER_REJECT_COLUMNS = ["line_id", "line", "reason"]
ORDERS_VIEW = "orders_typed"


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Split at every single space (inner and leading empty tokens kept, trailing ones
    dropped). Valid: token 1 a 32-bit integer, at least 4 tokens, token 4 a decimal
    number. Tokens after the fourth are ignored. The first failing check, in that
    order, is the ``reason``; a doubled space shifts the later tokens."""
    split = lines.select("line_id", "line", split_once(F.col("line"), " ").alias("_t"))
    t = F.col("_t")
    typed = split.select("line_id", "line", F.size(t).alias("_n"),
                         parse_integer(F.get(t, 0), "int").alias("id"), F.get(t, 1).alias("name"),
                         F.get(t, 2).alias("book"), parse_decimal(F.get(t, 3), "double").alias("price"))
    reason = first_failure([
        (F.col("id").isNotNull(), "id"),
        (F.col("_n") >= 4, "token_count"),
        (F.col("price").isNotNull(), "price"),
    ])
    return typed.select("line_id", "line", "id", "name", "book", "price", reason.alias("reason"))


def orders(lines: DataFrame) -> DataFrame:
    return parse_order_lines(lines).filter(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def order_rejects(lines: DataFrame) -> DataFrame:
    return parse_order_lines(lines).filter(F.col("reason").isNotNull()).select(*ORDER_REJECT_COLUMNS)
