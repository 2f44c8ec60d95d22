"""Word frequencies of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_WORDS = 100_000


def word_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each of the different ``wanted`` words (word, lower case) stands in all texts, where it does.

    Up to ``BROADCAST_WORDS`` of them go to all tasks, which then shuffle no
    other words; more are picked out of the counts of all words.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
    few = wanted.count() <= BROADCAST_WORDS
    counted = words.join(F.broadcast(wanted), "word", "left_semi") if few else words
    counted = counted.groupBy("word").agg(F.count("*").alias("total"))
    return counted if few else counted.join(wanted, "word", "left_semi")
