"""The word count job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.words import count_words
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import repartition_small_scan
from ringtrace.sinks.text import write_tuples


def write_word_counts(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text"
) -> DataFrame:
    """Count words in text files, or in the ``text`` column of another format, and write ``(word,count)`` lines."""
    texts = spark.read.schema("text string").load(input_path, format=input_format)
    counts = materialize(count_words(repartition_small_scan(texts)))
    write_tuples(counts, output_path)
    return counts
