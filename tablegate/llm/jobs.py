"""Jobs that run the text operators on a data directory's ``documents`` table (``doc_id``, ``text``, ``lang``).

Each job returns a report with sizes and digests, so two runs can be compared without transferring texts or token ids.
Jobs that train a model use a deterministic holdout split, so accuracy can be computed from the report.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import bpe
from tablegate.llm.edit_fingerprints import edit_distance_similarity
from tablegate.llm.execution import ship_library, text
from tablegate.llm.fertility import with_fertility_verdict
from tablegate.llm.fertility_measures import COUNT_METRICS, FERTILITY_METRICS
from tablegate.llm.language import fit_language_model, with_language
from tablegate.llm.line_quality import fit_line_model, with_line_quality
from tablegate.llm.near_duplicates import find_near_duplicate_clusters, weighted_jaccard
from tablegate.llm.packing import pack_documents
from tablegate.llm.repeats import with_repeats
from tablegate.llm.token_files import read_token_files, write_token_files
from tablegate.llm.vocabularies import BYTE_BPE, ID_TYPE, MULTILINGUAL_RANKS
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.tables import read_table


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Ship this package to the executors and read a table of texts."""
    ship_library(spark)
    return read_table(spark, data_dir, name)


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)


def _n_tokens() -> Column:
    return F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens")


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the weighted Jaccard similarity of their five-word shingles."""
    return find_near_duplicate_clusters(
        read_corpus(spark, data_dir), weighted_jaccard(threshold)
    )


def find_edited_copies(
    spark: SparkSession, data_dir: str, max_edits: int = 16
) -> DataFrame:
    """Cluster documents within a small edit distance, such as those that differ only by typos or a date."""
    return find_near_duplicate_clusters(
        read_corpus(spark, data_dir), edit_distance_similarity(max_edits)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = MULTILINGUAL_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, reporting token counts and digests to check for loss."""
    return bpe.encode(read_corpus(spark, data_dir), ranks).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, capacity: int = 2048, vocabulary: str = BYTE_BPE
) -> DataFrame:
    """Pack all documents into training sequences and report each chunk's sequence and offset."""
    chunks = pack_documents(
        read_corpus(spark, data_dir), capacity, vocabulary=vocabulary
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str = BYTE_BPE,
) -> DataFrame:
    """Write token ids as Arrow files under ``tokens``, then read them back and summarize each document."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(read_corpus(spark, data_dir), tokens_dir, vocabulary=vocabulary)
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_language_model(docs.where("NOT held_out"))
    return with_language(docs, model).selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count metrics, its tokenizer fertility and whether it passes the quality rules."""
    evaluated = with_fertility_verdict(
        read_corpus(spark, data_dir).select("doc_id", "text", "lang"), keep_text=False
    )
    report_fields = (
        *COUNT_METRICS,
        "base_failed",
        "kept",
        "script",
        *FERTILITY_METRICS,
        "outside",
    )
    return evaluated.select("doc_id", *(f"fertility.{name}" for name in report_fields))


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train the line quality model on 80% of the ``labels`` table and score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = fit_line_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("quality.score") >= threshold).cast("int").alias("predicted")
    return with_line_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "quality.score", predicted
    )


def measure_repeats(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove substrings that occur more than once in the corpus and report the bytes removed per document."""
    n_bytes = F.octet_length(text()).cast("long")
    return with_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
