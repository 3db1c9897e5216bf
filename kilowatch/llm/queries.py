"""Queries that run each operator on a full table in a corpus directory, as functions of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. When an
operator's output is as large as the corpus, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import (
    alignment,
    bpe,
    embeddings,
    interpolation,
    licenses,
    mixing,
    near_duplicates,
    perplexity,
    quality,
    sharding,
    substrings,
    topics,
    urls,
)
from kilowatch.llm.documents import spread, text_bytes
from kilowatch.llm.tokenizer_pair import TokenizerPair
from kilowatch.workspace import stage

# Exponents applied to observed token counts: sources become uniform; languages and their topics are only smoothed.
MIX_TARGETS = {
    "topic": mixing.ConditionalTarget("lang", 0.7),
    "lang": 0.7,
    "source": 0.0,
}
MIX_KEEP_SHARE = 0.6
SHARDS = 16
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word windows, returning each document's removal counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        F.size("removed_spans").alias("n_cuts"),
    )


def interpolated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    scores = interpolation.score_by_deleted_interpolation(
        _read_documents(spark, data_dir), ~_in_fold(7, 2), order=3
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def weighted_minhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        _read_documents(spark, data_dir)
    ).select("doc_id", "class_id", "class_size", "kept")


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity band."""
    return perplexity.apply_quality_rules(_read_documents(spark, data_dir, "lang"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component within its label, at a cosine similarity threshold of 0.93."""
    clusters = embeddings.cluster_embeddings(
        read_table(spark, data_dir, "embeddings"),
        embeddings.JoinSettings(threshold=0.93),
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        _read_documents(spark, data_dir),
        bpe.Tokenizer.load(spark, ranks_path),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome, for a mixture with uniform sources and smoothed languages and topics."""
    with_features = topics.with_term_features(
        _read_documents(spark, data_dir, "source", "lang")
    ).withColumn("text", F.xxhash64("text"))
    with_topics = stage(topics.with_topic(with_features, lang_col="lang"))
    return mixing.mix_to_targets(with_topics, MIX_TARGETS, MIX_KEEP_SHARE).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes. ``score`` is the highest template containment, or 0."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(
        _read_documents(spark, data_dir), threshold=0.8
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.col("labels")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a ranker trained on the labels of four of five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(5, 0)
    ranker = quality.fit_ranker(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = quality.threshold_by_quantile(
        stage(quality.with_strength(docs, ranker).drop("text")), ranker
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "strength",
        "reject_share",
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    text = text_bytes("text")
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    resharded = sharding.assign_shards(
        doc_stats, sharding.ShardTree.regular(SHARDS + 1)
    ).withColumnRenamed("shard", "grown_shard")
    with_shards = stage(
        sharding.assign_shards(resharded, sharding.ShardTree.regular(SHARDS))
    )
    with_slots = sharding.assign_slots(with_shards, ["doc_id", "text_crc32"])
    return with_slots.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and measure how common those alignments are in the corpus."""
    tokenizers = TokenizerPair.load(spark, byte_level_path, piece_path)
    aligned = alignment.align_tokenizers(
        read_table(spark, data_dir, "documents"), tokenizers
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return aligned.by_document(
        aligned.measures().select("text_key", *alignment.MEASURES, digest)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest match in `URL_RULES`, falling back to the trust and distrust propagated to its host."""
    verdicts = urls.filter_urls(
        read_table(spark, data_dir, "pages"), urls.UrlPolicy(URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
