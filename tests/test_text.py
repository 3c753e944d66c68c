"""Tokenizers against a brute-force model of the split rules."""

import re

from pyspark.sql import functions as F

from eventide.functions.text import nonword_tokens, space_tokens


def _java_like_split(text, pattern):
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SAMPLES = ["", " ", "   ", "a", " a", "a ", "a  b", "a\tb c", "  lead", "café naïve", "x--y!",
           "🙂 smile", "it's", "ﬁne ĳ", "Hello World Hello Again", "   four leading"]


def test_space_and_nonword_tokens(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "text string")
    rows = df.select("text", space_tokens(F.col("text")).alias("s"),
                     nonword_tokens(F.col("text")).alias("w")).collect()
    for r in rows:
        assert r["s"] == _java_like_split(r["text"], " "), r["text"]
        assert r["w"] == _java_like_split(r["text"], r"[^A-Za-z0-9_]+"), r["text"]
