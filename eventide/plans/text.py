"""Word jobs over prose lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import long_enough, nonword_tokens, space_tokens
from eventide.operators.ordering import expand_running_counts, global_position
from eventide.sources.tables import read_table

RUNNING_COUNT_THRESHOLD = 5


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", ["line_id", "text"])


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token with its 0-based position in the line."""
    return (text_lines(spark, data_dir)
            .select("line_id", F.posexplode(space_tokens(F.col("text"))).alias("pos", "token"))
            .select("line_id", F.col("pos").cast("int"), "token"))


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines(spark, data_dir).select(F.explode(space_tokens(F.col("text"))).alias("word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Frequency per distinct word; counted partially on the map side, so frequent
    words do not skew the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def word_frequency_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(words(spark, data_dir))


def word_frequency_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = text_lines(spark, data_dir).select(F.explode(nonword_tokens(F.col("text"))).alias("word"))
    return word_counts(tokens)


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words(spark, data_dir).filter(long_enough(F.col("word")))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words of three or more code points (a top-n report)."""
    counts = word_counts(long_words(spark, data_dir))
    top = counts.orderBy(F.col("frequency").desc(), F.col("word").asc()).limit(n)
    return global_position(top, [F.col("frequency").desc(), F.col("word").asc()], name="rank",
                           partitions=1).select(F.col("rank").cast("int"), "word", "frequency")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return words(spark, data_dir).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def approx_word_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all long tokens.

    Counts are exact (partial aggregation keeps the shuffle to one row per word and
    partition), which is within any error bound; the total is one scalar aggregate.
    """
    counts = word_counts(long_words(spark, data_dir))
    total = counts.agg(F.sum("frequency").alias("_total"))
    return (counts.join(F.broadcast(total), how="cross")
            .filter(F.col("frequency") >= F.col("_total") * share)
            .select("word", "frequency"))


def running_word_counts_over_five(spark: SparkSession, data_dir: str,
                                  threshold: int = RUNNING_COUNT_THRESHOLD) -> DataFrame:
    """Batch form of the running count: a word seen ``n`` times emits ``threshold+1 .. n``.

    The result does not depend on arrival order, so it is the final output of the
    streaming job (``eventide.streaming.running``) over the same lines.
    """
    counts = word_counts(long_words(spark, data_dir))
    return expand_running_counts(counts, ["word"], "frequency", "count", first=threshold + 1)


# Reference SQL (DuckDB dialect): tokens by single spaces, trailing empty tokens
# dropped, an empty line giving one empty token.
_TOKENS_SQL = """
WITH l AS (SELECT line_id, text, rtrim(text, ' ') AS s FROM text_lines),
t AS (SELECT line_id, unnest(CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                  ELSE string_split(s, ' ') END) AS word FROM l)
"""
WORD_FREQUENCY_SPACE_SQL = _TOKENS_SQL + "SELECT word, count(*) AS frequency FROM t GROUP BY word"
TOP_WORDS_SQL = _TOKENS_SQL + """SELECT CAST(rank AS INTEGER) AS rank, word, frequency FROM (
  SELECT word, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM t WHERE length(word) > 2 GROUP BY word) WHERE rank <= 100"""
RUNNING_WORD_COUNTS_SQL = _TOKENS_SQL + """SELECT word, CAST(k AS BIGINT) AS count FROM (
  SELECT word, count(*) AS n FROM t WHERE length(word) > 2 GROUP BY word) c, range(6, n + 1) r(k)"""
TEXT_TOKENS_SQL = """
WITH l AS (SELECT line_id, text, rtrim(text, ' ') AS s FROM text_lines),
a AS (SELECT line_id, CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                           ELSE string_split(s, ' ') END AS toks FROM l)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM a, range(1, len(toks) + 1) r(i)"""
WORD_FREQUENCY_NONWORD_SQL = """
WITH l AS (SELECT text, regexp_replace(text, '[^A-Za-z0-9_]+$', '') AS s FROM text_lines),
t AS (SELECT unnest(CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END) AS word FROM l)
SELECT word, count(*) AS frequency FROM t GROUP BY word"""
