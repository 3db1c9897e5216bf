"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. ``sf_dir`` is the corpus directory, from which the first stage
reads ``labels.parquet``. Empty input produces empty output.

No stage truncates text, and extra columns pass through regardless of their names until the last stage
drops them. Duplicate rows are kept or dropped together until the second stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import bpe, mixing, near_duplicates, quality, substrings, topics
from kilowatch.llm.documents import spread, unwrap, wrap
from kilowatch.llm.queries import MIX_KEEP_SHARE, MIX_TARGETS, read_table
from kilowatch.llm.scratch import Scratch
from kilowatch.workspace import stage, temporary_results


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the pairwise ranker. Null text is treated as empty; without labels, all rows are kept."""
    wrapped = wrap(spread(docs), "doc_id", "text")
    ranker = quality.fit_ranker(wrapped, read_table(spark, sf_dir, "labels"))
    scored = stage(quality.with_strength(wrapped, ranker).drop("text"))
    return unwrap(quality.threshold_by_quantile(scored, ranker).filter("accepted"), {})


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return near_duplicates.drop_near_duplicates(spread(docs))


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 20 words, and drop documents whose words are all removed.

    Unchanged texts, including null and empty ones, keep their original ``n_chars``.
    """
    deduplicated = substrings.remove_repeated_passages(
        wrap(spread(docs), "doc_id", "text"), window=20
    )
    is_changed = F.col("n_removed") > 0
    output_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        output_columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unwrap(
        deduplicated.filter(~is_changed | (F.col("n_removed") < F.col("n_words"))),
        output_columns,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to balance sources and reduce language and topic skew. Null counts as a separate source or language."""
    featurized = topics.with_term_features(
        wrap(spread(docs), "doc_id", "text", "source", "lang")
    )
    with_topics = topics.with_topic(
        featurized.withColumn("text", F.xxhash64("text")), lang_col="lang"
    )
    return unwrap(
        mixing.mix_to_targets(with_topics, MIX_TARGETS, MIX_KEEP_SHARE).filter(
            "sampled"
        ),
        {},
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag whether they decode back to the text."""
    encoded = bpe.encode_texts(
        spread(docs.select("doc_id", "text", "lang", "source")),
        bpe.Tokenizer.load(spark),
        round_trip=True,
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("token_ids").cast("long")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``. Each result is staged as Parquet, and only the final one is retained."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "pipeline") as scratch:
        for _, stage_fn in STAGES[:-1]:
            with temporary_results(spark):
                docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        _, encode = STAGES[-1]
        return stage(encode(spark, docs, sf_dir))
