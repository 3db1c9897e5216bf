"""Quality filtering with length and repetition heuristics, followed by a per-language perplexity band.

The model is trained on every document that passes the heuristics and has a low symbol-to-word ratio.
Texts are scored out of fold, since a text's own counts would make its rare n-grams look likely.
Perplexity far above a language's typical range indicates noise or another language, and perplexity
far below it indicates templated text. Bands extend a margin beyond the typical range instead of
rejecting a fixed fraction, so they drop nothing from a corpus without outliers.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import signals
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.kneser_ney import KneserNey, train_kneser_ney
from kilowatch.llm.words import WHITESPACE, split_words
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BINS_PER_BIT = 256


@dataclass(frozen=True)
class QualityRules:
    """Filter settings. A language's band spans its ``usual`` perplexity quantiles, widened by a factor of ``margin``.

    A language with fewer than ``min_band_texts`` training documents falls back to the band pooled over all languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_training_symbols_per_word: float = 0.1
    usual: tuple[float, float] = (0.05, 0.95)
    margin: float = 1.5
    order: int = 5
    folds: int = 2
    min_band_texts: int = 20
    broadcast_ngrams: int = 1_000_000


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's id, language, quality metrics and verdict. If no ``model`` is given, train one on ``docs``.

    * ``n_words``: words separated by ASCII whitespace. ``word_chars``: code points in those words.
    * ``n_symbols``: occurrences of ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in trigrams that occur at least twice in the text.
    * ``base_failed``: the text has too few words (including empty or null text) or too many repeated words.
    * ``perplexity`` per byte, the language's ``band_low`` and ``band_high``, and the final verdict ``kept``.

    A null language is treated as a separate language. If the corpus has no training documents, there is
    no band and only the heuristics apply. Duplicate rows are each counted.
    """
    text = text_bytes(text_col).alias("text")
    model = model or train_kneser_ney(
        docs.select(text),
        rules.order,
        rules.folds,
        rules.broadcast_ngrams,
        partial(_passes_heuristic_rules, rules),
    )
    language_key = F.to_json(F.array(quoted_col(lang_col).cast("string"))).alias(
        "language"
    )
    rows = docs.select(
        quoted_col(id_col).alias("id"),
        quoted_col(lang_col).alias("lang"),
        language_key,
        text,
    )
    schema = (
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        + ", base_failed boolean, trusted boolean"
    )
    scored = model.with_perplexity(rows, partial(_apply_heuristic_rules, rules), schema)

    # Bin perplexities first so that per-language quantiles are computed in bounded memory.
    histogram = (
        scored.filter("trusted")
        .groupBy("language", F.round(F.log2("perplexity") * _BINS_PER_BIT).alias("bin"))
        .count()
    )
    low, high = (
        F.pow(2.0, F.percentile("bin", quantile, F.col("count")) / _BINS_PER_BIT)
        for quantile in rules.usual
    )
    bounds = (low / rules.margin).alias("band_low"), (high * rules.margin).alias(
        "band_high"
    )
    bands = materialize(
        histogram.rollup("language").agg(F.sum("count").alias("texts"), *bounds)
    )
    pooled_band = (
        bands.filter(F.col("language").isNull()).select("band_low", "band_high").first()
    )
    with_bands = lookup(
        scored, bands.filter(F.col("texts") >= rules.min_band_texts), "language", "left"
    )
    is_in_band = F.coalesce(
        F.col("perplexity").between(F.col("band_low"), F.col("band_high")), F.lit(True)
    )
    return (
        with_bands.fillna(pooled_band.asDict()) if pooled_band else with_bands
    ).select(
        F.col("id").alias(id_col),
        *_COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & is_in_band).alias("kept"),
        F.col("lang").alias(lang_col),
        "perplexity",
        "band_low",
        "band_high",
    )


def _apply_heuristic_rules(
    rules: QualityRules, rows: pa.RecordBatch
) -> dict[str, np.ndarray]:
    words = split_words(rows["text"])
    histograms = signals.byte_histograms(words)
    repeat_counts = signals.count_repeated_words(words)
    symbol_counts = signals.count_bytes(histograms, signals.SYMBOLS)
    failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": histograms.sum(axis=1)
        - signals.count_bytes(histograms, WHITESPACE + signals.CONTINUATION_BYTES),
        "n_symbols": symbol_counts,
        "n_dup_lines": signals.count_duplicate_lines(words),
        "n_repeat_words": repeat_counts,
        "base_failed": failed,
        "trusted": ~failed
        & (symbol_counts <= rules.max_training_symbols_per_word * words.counts),
    }


def _passes_heuristic_rules(rules: QualityRules, rows: pa.RecordBatch) -> np.ndarray:
    return _apply_heuristic_rules(rules, rows)["trusted"]
