"""Corpus preparation pipeline: filter and deduplicate raw documents, then pack them into training sequences.

    spark-submit --conf spark.checkpoint.dir=... --py-files tablegate.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the same columns as their input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.execution import (
    SLICE_BYTES,
    materialize_with_cleanup,
    wrap_with_key,
    ship_library,
)
from tablegate.llm.fertility import with_fertility_verdict
from tablegate.llm.jobs import read_corpus
from tablegate.llm.language import fit_language_model, with_language
from tablegate.llm.near_duplicates import drop_near_duplicates
from tablegate.llm.packing import pack_documents
from tablegate.llm.repeats import remove_repeats
from tablegate.runtime.session import start_session

# The top language must be more likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5
# Approximate minimum size of a 50-word passage, assuming short words.
MIN_REPEAT_BYTES = 200

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and default to small Arrow batches, leaving worker memory for cached vocabularies and models."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2 * SLICE_BYTES)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the filter inputs and nest the original columns in ``row`` so filter output cannot overwrite them."""
    return wrap_with_key(docs).select("row.text", "row.lang", "row")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    _configure_session(spark)
    evaluated_df = with_fertility_verdict(_wrap_rows(docs), keep_text=False)
    return evaluated_df.where("fertility.kept").select("row.*")


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not confidently match a corpus language. Keep all if no document has a ``lang``."""
    _configure_session(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return (
        with_language(_wrap_rows(docs), model)
        .where(F.col("language.score") > MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    _configure_session(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars`` if present."""
    _configure_session(spark)
    deduped_df = remove_repeats(docs, MIN_REPEAT_BYTES)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return segments of token IDs, each with its position in a 2,048-token sequence."""
    _configure_session(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder with the documents table")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_dir)
