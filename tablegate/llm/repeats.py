"""Exact substring deduplication: remove every repeated passage in a corpus using a partitioned suffix sort.

A suffix array makes identical windows adjacent, but a corpus-wide one does not fit on a single machine. Suffixes are
therefore partitioned into q-gram buckets, and each bucket is sorted within a task by bucket-pointer refinement:

1. Bucket each window by its minimizer (smallest q-gram). A *run* of consecutive windows with the same minimizer is
   stored as one small row. Most buckets have a single anchor and are pruned without shuffling any text.
2. Fetch the bytes of the remaining runs. Identical runs are deduplicated into one *variant* with a count, so even a
   passage shared by a third of all documents is sorted only once.
3. Repartition skewed buckets, which still have many variants, by longer q-grams, up to the full window width.
4. Refine each bucket to the window width and map the repeated windows back to their documents.

Hashes are used only for bucketing. Windows are compared by their bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm import suffix_buckets
from tablegate.llm.arrays import (
    to_python_list,
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    struct_array,
    segment_sums,
)
from tablegate.llm.execution import (
    ROW_KEY_TYPE,
    make_batch_builder,
    digest,
    materialize_with_cleanup,
    wrap_with_key,
    select_keyed_texts,
    map_slices,
    apply_text_udf,
    slice_batches,
    materialize_with_row_count,
    unwrap_with_column,
)
from tablegate.operators.joins import lookup
from tablegate.runtime.sizes import get_shuffle_partitions
from tablegate.runtime.workspace import materialize, materialize_steps

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# With at most 2^16 suffixes, four bucket pointers fit into one sort key.
_BLOCK_BYTES = 1 << 16
# Each repartitioning pass reduces the number of candidate q-grams per window by this factor.
_NARROWING = 8


def with_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    max_variants: int = 256,
    into: str = "repeats",
) -> DataFrame:
    """Add a struct column with the text's repeated UTF-8 byte ``spans`` and the remaining bytes (``kept``).

    A byte is repeated if it lies in a substring of length ``min_bytes`` that also occurs at another position. Matches
    may overlap and may be in any document, including the same one or a duplicate row. Every occurrence is marked,
    including the first. Spans are maximal and sorted. Text that is null, empty or shorter than ``min_bytes`` has none.

    ``whole_characters`` expands spans to character boundaries so the remaining bytes are valid UTF-8.
    ``max_variants`` limits how many variants of one bucket a task processes and does not affect the result.
    """
    if min_bytes < 1 or max_variants < 1:
        raise ValueError("min_bytes and max_variants must be positive")
    gram = -(-min_bytes // 3)
    build_runs = partial(_find_shared_runs, select_keyed_texts(docs), min_bytes, gram)
    spans_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(build_runs, min_bytes, gram, max_variants),
    )
    keyed_df = wrap_with_key(docs)
    repeats_col = _remove_spans(
        F.coalesce(F.col("row.text").cast("binary"), F.lit(b"")),
        F.col("spans"),
        whole_characters,
    )
    return unwrap_with_column(
        keyed_df.join(spans_df, keyed_df.key == spans_df.owner, "left"),
        into,
        repeats_col,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated spans at character boundaries and drop documents that become blank as a result.

    Text without repeats is returned unchanged, even if it is null or empty.
    """
    repeats_df = with_repeats(
        wrap_with_key(docs).select("row.doc_id", "row.text", "row"),
        min_bytes,
        whole_characters=True,
    )
    is_unchanged = F.size("repeats.spans") == 0
    remaining_text = F.col("repeats.kept").cast("string")
    updated_row = F.col("row").withField(
        "text", F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    )
    # Use explode because a filter would evaluate span removal twice: in the predicate and in the projection.
    retained_rows = F.when(
        is_unchanged | remaining_text.rlike(r"\S"), F.array(updated_row)
    )
    return repeats_df.select(F.explode(retained_rows).alias("row")).select("row.*")


def _find_shared_runs(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Return the runs in buckets with more than one anchor, in the schema ``_find_repeated_spans`` expects."""

    def assign_buckets(batch: pa.RecordBatch) -> dict:
        runs = suffix_buckets.partition_by_minimizer(
            *to_byte_buffer(batch["content"]), width, gram
        )
        return runs | {"key": batch["key"].take(runs["text"])}

    def fetch_run_content(batch: pa.RecordBatch) -> dict:
        candidates = batch["wanted"].flatten()
        runs = {
            name: candidates.field(name).to_numpy()
            for name in ("start", "length", "bucket")
        }
        return _deduplicate_run_content(
            batch, runs | {"text": batch["wanted"].value_parent_indices().to_numpy()}
        )

    content_df = texts.select("key", F.col("text").cast("binary").alias("content"))
    schema = f"key {ROW_KEY_TYPE}, start int, length int, bucket long, anchors int"
    runs_df = materialize(
        map_slices(content_df, assign_buckets, schema, sized_by="content")
    )
    shared_buckets = materialize(
        runs_df.groupBy("bucket")
        .agg(F.sum("anchors").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    shared_runs = lookup(runs_df, shared_buckets, ["bucket"], how="left_semi")
    runs_by_doc = materialize(
        shared_runs.groupBy("key").agg(
            F.collect_set(F.struct("start", "length", "bucket")).alias("wanted")
        )
    )
    source_df = content_df.join(runs_by_doc, "key").selectExpr(
        "key AS owner", "1L AS copies", "content", "wanted"
    )
    return map_slices(
        source_df, fetch_run_content, _run_schema(ROW_KEY_TYPE), sized_by="content"
    )


def _run_schema(owner_type: str) -> str:
    return f"bucket long, content binary, copies long, places array<struct<owner: {owner_type}, start: int>>"


def _deduplicate_run_content(
    batch: pa.RecordBatch, runs: dict[str, np.ndarray]
) -> dict:
    """Extract each run's bytes from the batch and return one row per distinct value, with all its occurrences."""
    contents = to_python_list(batch["content"])
    ranges = zip(*(runs[name].tolist() for name in ("text", "start", "length")))
    encoded = pa.array(
        [contents[i][pos : pos + size] for i, pos, size in ranges], pa.binary()
    ).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy())
    offsets = run_offsets(encoded.indices.to_numpy()[order])
    row_indices, starts, buckets = (
        runs[name][order] for name in ("text", "start", "bucket")
    )
    return {
        "bucket": buckets[offsets[:-1]],
        "content": encoded.dictionary,
        "copies": segment_sums(batch["copies"].to_numpy()[row_indices], offsets),
        "places": list_array(
            struct_array(owner=batch["owner"].take(row_indices), start=starts), offsets
        ),
    }


def _find_repeated_spans(
    build_runs: Callable[[], DataFrame], width: int, gram: int, max_variants: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each ``owner`` in the output of ``build_runs``."""
    runs_df = materialize_steps(
        lambda: build_runs().withColumn("variant", digest("content"))
    )
    variants = materialize(
        runs_df.groupBy("bucket", "variant", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    variants = variants.withColumnRenamed("variant", "owner")
    skewed_buckets, num_skewed = materialize_with_row_count(
        variants.groupBy("bucket").count().where(F.col("count") > max_variants)
    )
    if num_skewed and gram < width:
        longer_gram = width - (width - gram) // _NARROWING

        def reassign_buckets(batch: pa.RecordBatch) -> dict:
            return _deduplicate_run_content(
                batch,
                suffix_buckets.partition_by_minimizer(
                    *to_byte_buffer(batch["content"]), width, longer_gram
                ),
            )

        non_skewed_df, skewed_df = (
            lookup(variants, skewed_buckets, ["bucket"], how=how)
            for how in ("left_anti", "left_semi")
        )
        rebucket_runs = partial(
            map_slices,
            skewed_df,
            reassign_buckets,
            _run_schema("binary"),
            sized_by="content",
        )
        variant_spans = _find_variant_spans(non_skewed_df, width).union(
            _find_repeated_spans(rebucket_runs, width, longer_gram, max_variants)
        )
    else:
        variant_spans = _find_variant_spans(variants, width)

    occurrences = runs_df.select(F.inline("places"), "variant")
    spans_df = lookup(
        occurrences,
        materialize(variant_spans.toDF("variant", "spans")),
        ["variant"],
        how="inner",
    )
    shifted_span = F.struct(
        *(
            (F.col("start") + F.col(f"span.{bound}")).alias(bound)
            for bound in ("start", "end")
        )
    )
    grouped_df = (
        spans_df.withColumn("span", F.explode("spans"))
        .groupBy("owner")
        .agg(F.collect_set(shifted_span).alias("spans"))
    )

    # Without merging, every occurrence of a repartitioned variant would carry dozens of overlapping spans.
    def merge_overlaps(spans: pa.ListArray, _: pa.Array) -> pa.Array:
        return _span_lists(
            *suffix_buckets.merge_spans(*_flatten_spans(spans), len(spans))
        )

    return grouped_df.withColumn(
        "spans",
        apply_text_udf(merge_overlaps, _SPANS_TYPE, F.col("spans"), F.size("spans")),
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into arrays of starts, ends and parent row indices."""
    starts, ends = (
        spans.flatten().field(bound).to_numpy().astype(np.int64)
        for bound in ("start", "end")
    )
    return starts, ends, spans.value_parent_indices().to_numpy()


def _span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return list_array(struct_array(start=starts, end=ends), offsets)


def _find_variant_spans(variants: DataFrame, width: int) -> DataFrame:
    """Return the repeated ``spans`` of each variant that has any, sorting suffixes in blocks of complete buckets."""
    schema = f"owner binary, spans {_SPANS_TYPE}"
    build_batch = make_batch_builder(schema)

    def refine_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(slice_batches(batches, "content")):
            data, offsets = to_byte_buffer(batch["content"])
            counts = batch["copies"].to_numpy()
            bucket_offsets = run_offsets(batch["bucket"].to_numpy())
            matches = []
            for block in slice_by_size(np.diff(offsets[bucket_offsets]), _BLOCK_BYTES):
                lo = bucket_offsets[block.start]
                hi = bucket_offsets[block.stop]
                texts = (
                    data[offsets[lo] : offsets[hi]],
                    offsets[lo : hi + 1] - offsets[lo],
                )
                matches.append(
                    offsets[lo]
                    + suffix_buckets.find_repeated_windows(*texts, counts[lo:hi], width)
                )
            starts = np.concatenate(matches)
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            starts -= offsets[row_indices]
            starts, ends, span_offsets = suffix_buckets.merge_spans(
                starts, starts + width, row_indices, len(batch)
            )
            spans = _span_lists(starts, ends, span_offsets)
            yield build_batch({"owner": batch["owner"], "spans": spans}).filter(
                np.diff(span_offsets) > 0
            )

    partitioned_df = variants.repartition(
        get_shuffle_partitions(variants.sparkSession), "bucket"
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        refine_buckets, schema
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket crosses a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = int(run_offsets(combined["bucket"].to_numpy())[-2])
        if last_bucket_start:
            yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_batch(contents: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        data, offsets = to_byte_buffer(contents)
        starts, ends, row_indices = _flatten_spans(span_lists)
        if whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            is_continuation_byte[offsets] = False
            for _ in range(3):
                starts -= is_continuation_byte[offsets[row_indices] + starts]
                ends += is_continuation_byte[offsets[row_indices] + ends]
        starts, ends, span_offsets = suffix_buckets.merge_spans(
            starts, ends, row_indices, len(contents)
        )
        retained = np.delete(
            data,
            concat_ranges(
                offsets[offsets_to_parent_indices(span_offsets)] + starts, ends - starts
            ),
        )
        retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return struct_array(
            spans=_span_lists(starts, ends, span_offsets),
            kept=binary_array(retained, retained_offsets),
        )

    return apply_text_udf(
        remove_from_batch, f"struct<spans: {_SPANS_TYPE}, kept: binary>", content, spans
    )
