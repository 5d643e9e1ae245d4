"""Text quality rules based on tokenizer fertility.

Low-quality text tokenizes differently from prose. Symbols, all-caps text and encoding errors produce more tokens per
character and more byte fallbacks, while menus and repetition lower token entropy. Normal values depend on language and
text length, so tolerance bands are fitted on the corpus itself, as the median plus or minus a multiple of a robust
standard deviation. This assumes that most texts in each language are of good quality.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import column, concat_matching_names
from tablegate.llm.execution import unwrap_with_column
from tablegate.llm.fertility_measures import compute_text_metrics
from tablegate.operators.joins import lookup
from tablegate.runtime.workspace import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class ToleranceBand:
    """The number of standard deviations a metric may fall below or above its group's median."""

    below: float
    above: float
    # Minimum deviation, which keeps the band of a low-variance group from collapsing to a point.
    least_deviation: float
    # Factor that widens the script's bounds for low-resource languages, which the tokenizers cover poorly.
    leeway: float = 3


@dataclass(frozen=True)
class FertilityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    # Minimum number of unrelated texts required to fit bands for a group.
    min_group_texts: int = 30
    # Minimum fraction of plain words for leeway to apply: a low-resource language explains unusual words, not symbols.
    min_plain_share: float = 2 / 3
    chars_per_token: ToleranceBand = ToleranceBand(
        below=4, above=8, least_deviation=0.04
    )
    chars_per_piece: ToleranceBand = ToleranceBand(
        below=4, above=8, least_deviation=0.04
    )
    fallback_share: ToleranceBand = ToleranceBand(
        below=8, above=4, least_deviation=0.0125, leeway=5
    )
    relative_entropy: ToleranceBand = ToleranceBand(
        below=3, above=8, least_deviation=0.008, leeway=1.5
    )

    @property
    def bands(self) -> dict[str, ToleranceBand]:
        return {
            name: band
            for name, band in vars(self).items()
            if isinstance(band, ToleranceBand)
        }


def with_fertility_verdict(
    docs: DataFrame,
    rules: FertilityRules = FertilityRules(),
    language_col: str | None = "lang",
    output_col: str = "fertility",
    keep_text: bool = True,
) -> DataFrame:
    """Add a struct of ``compute_text_metrics`` fields, ``base_failed``, ``outside`` (out-of-band metrics) and ``kept``.

    A text fails the base rules if it has too few words (including null or empty text) or too many repeated words. Other
    texts are checked against the bands for their language, or for their script if the language is null. Length-specific
    bands are used when enough texts have that length; otherwise the bands for all lengths apply. A language with too
    few texts falls back to its script's bands, widened by ``leeway`` if the text is mostly plain words. If the script
    also has too few texts, only the base rules apply. Bounds are inclusive. Duplicates get the same verdict and count
    once when fitting bands. Texts are tokenized once and never shuffled; ``keep_text=False`` also avoids storing them.
    """
    passthrough_cols = [
        column(name) for name in docs.columns if keep_text or name != "text"
    ]
    lang = (column(language_col) if language_col else F.lit(None)).cast("string")
    metrics_df = materialize(
        docs.select(
            F.struct(*passthrough_cols).alias("row"),
            lang.alias("lang"),
            compute_text_metrics().alias("m"),
        )
    )
    is_repetitive = 100 * F.col("m.n_repeat_words") > rules.max_repeat_percent * F.col(
        "m.n_words"
    )
    base_failed = (F.col("m.n_words") < rules.min_words) | is_repetitive
    bands_df = materialize(_fit_bands(metrics_df.where(~base_failed), rules))

    fitted_groups = bands_df.select("group", F.lit(True).alias("has_bands"))
    metrics_df = lookup(
        metrics_df.withColumn("group", _language_group()), fitted_groups, ["group"]
    )
    reference_group = F.when(F.col("has_bands"), _language_group()).otherwise(
        _script_group()
    )
    for name, group in {
        "narrow": _with_length_bucket(reference_group),
        "wide": reference_group,
    }.items():
        metrics_df = lookup(
            metrics_df.withColumn("group", group),
            bands_df.toDF("group", name),
            ["group"],
        )
    bounds = F.coalesce("narrow", "wide")
    use_leeway = (
        F.isnotnull("lang")
        & F.isnull("has_bands")
        & (F.col("m.plain_share") >= rules.min_plain_share)
    )

    def is_outlier(name: str, band: ToleranceBand) -> Column:
        leeway = F.when(use_leeway, band.leeway).otherwise(1)
        return ~F.col("m")[name].between(
            bounds[name].low / leeway, bounds[name].high * leeway
        )

    outlier_metrics = concat_matching_names(
        {name: is_outlier(name, band) for name, band in rules.bands.items()}
    )
    is_valid = ~base_failed & (outlier_metrics == "")
    verdict = F.struct(
        "m.*",
        base_failed.alias("base_failed"),
        outlier_metrics.alias("outside"),
        is_valid.alias("kept"),
    )
    return unwrap_with_column(metrics_df, output_col, verdict)


def _language_group() -> Column:
    return F.concat(F.lit("language "), "lang")


def _script_group() -> Column:
    return F.concat(F.lit("script "), "m.script")


def _with_length_bucket(group: Column) -> Column:
    """Prefix the group key with a power-of-two word count bucket."""
    return F.concat(F.floor(F.log2(F.col("m.n_words") + 1)).cast("string"), group)


def _fit_bands(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """For each ``group``, return a struct with the ``low`` and ``high`` bounds of each metric.

    Each family of duplicates is first collapsed to one row, since a large family would shrink the band to a point.
    Rounded values are then counted, so the exact quartiles of any group are computed from a few thousand rows.
    """
    group_keys = F.array(
        _language_group(),
        _script_group(),
        _with_length_bucket(_language_group()),
        _with_length_bucket(_script_group()),
    )
    exploded_df = metrics_df.select(
        F.explode(F.array_compact(group_keys)).alias("group"), "m.*"
    )
    deduplicated_df = exploded_df.groupBy("group", "family").agg(
        *(F.round(F.max(name), 3).alias(name) for name in rules.bands)
    )
    unpivoted_df = deduplicated_df.unpivot(
        "group", list(rules.bands), "measure", "value"
    )
    value_counts = unpivoted_df.groupBy("group", "measure", "value").count()

    def compute_bounds(name: str, band: ToleranceBand) -> Column:
        quartiles = F.percentile(
            F.when(F.col("measure") == name, F.col("value")),
            [0.25, 0.5, 0.75],
            F.col("count"),
        )
        median = quartiles[1]
        stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        stddev = F.greatest(stddev, F.lit(band.least_deviation))
        return F.struct(
            (median - band.below * stddev).alias("low"),
            (median + band.above * stddev).alias("high"),
        )

    bounds = F.struct(
        *(compute_bounds(name, band).alias(name) for name, band in rules.bands.items())
    )
    bands_df = value_counts.groupBy("group").agg(
        bounds.alias("bands"), (F.sum("count") / len(rules.bands)).alias("texts")
    )
    return bands_df.where(F.col("texts") >= rules.min_group_texts).drop("texts")
