"""Fuzzy matching of new spellings to supplier codes, trained on the alias dictionary and past reviews.

Each word of a spelling and its single-character deletions are match keys (``clue``). A key votes for
its most frequent code, weighted by how specific it is to that code, so generic terms like ``S.A.`` are
negligible and incorrect reviews are outvoted. One row per key makes matching an equi-join, with no
pairwise name comparison. A logistic regression then calibrates the votes into a match probability.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.names import strip_accents
from kilowatch.models.logistic import fit_probability
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize

_DICTIONARY_WEIGHT = 3
# Deletion variants of shorter words collide with other words.
_MIN_TYPO_LENGTH = 5
# Words at least this long, such as names with missing spaces, use character n-grams as match keys.
_LONG_WORD, _RUN_LETTERS = 40, 12
_FEATURES = ("strength", "dominance", "best_word", "unknown_vote")
# Two-fold cross-validation: voters 0 and 1 are each scored on a held-out fold of reviews; this one trains on all.
_FULL = 2


def match_spellings(
    spellings: DataFrame, aliases: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the ``predicted`` code (null if unmatched) and ``confidence`` for each distinct ``spelling``."""
    review_folds = reviews.select(
        "spelling",
        "short_name",
        F.pmod(F.xxhash64("review_id"), F.lit(2)).cast("int").alias("half"),
    )
    examples = review_folds.select(
        "spelling",
        "short_name",
        F.lit(1).alias("weight"),
        F.explode(F.array(1 - F.col("half"), F.lit(_FULL))).alias("voter"),
    ).union(
        aliases.select(
            "full_name",
            "short_name",
            F.lit(_DICTIONARY_WEIGHT),
            F.explode(F.lit([0, 1, _FULL])),
        )
    )

    queries = spellings.select("spelling").distinct().withColumn("voter", F.lit(_FULL))
    holdout = review_folds.withColumnRenamed("half", "voter")
    top_codes = materialize(
        _get_top_codes(
            queries.unionByName(holdout.drop("short_name").distinct()),
            _compute_votes(examples),
        )
    )

    holdout_predictions = lookup(holdout, top_codes, ["spelling", "voter"])
    probability = fit_probability(
        holdout_predictions, _FEATURES, F.col("code").eqNullSafe(F.col("short_name"))
    )
    scored = queries.join(top_codes, ["spelling", "voter"], "left").withColumn(
        "chance", F.when(F.col("code").isNotNull(), probability).otherwise(0.0)
    )
    return scored.select(
        "spelling",
        F.when(F.col("chance") >= 0.5, F.col("code")).alias("predicted"),
        F.greatest("chance", 1 - F.col("chance")).alias("confidence"),
    )


def _with_word_features(df: DataFrame) -> DataFrame:
    """Explode each spelling into one row per ``word`` and match key (``clue``)."""
    words = F.array_distinct(
        F.regexp_extract_all(
            F.upper(strip_accents("spelling")), F.lit(r"[\p{L}\d]+"), 0
        )
    )
    word = F.col("word")
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda pos: F.overlay(word, F.lit(""), pos, 1),
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), F.length(word) - _RUN_LETTERS + 1),
        lambda pos: word.substr(pos, F.lit(_RUN_LETTERS)),
    )
    key_arrays = [
        F.array(word),
        F.when(F.length(word).between(_MIN_TYPO_LENGTH, _LONG_WORD), deletions),
        F.when(F.length(word) >= _LONG_WORD, ngrams),
    ]
    match_keys = F.array_distinct(F.flatten(F.array_compact(F.array(*key_arrays))))
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn("word", F.explode(words)).withColumn(
        "clue", F.explode(match_keys)
    )


def _compute_votes(examples: DataFrame) -> DataFrame:
    """Return the best-supported ``code`` (null for no supplier) and its ``vote`` per voter and match key."""
    support = (
        _with_word_features(examples)
        .groupBy("voter", "clue", "short_name")
        .agg(F.sum("weight").alias("weight"))
    )
    key_stats = support.groupBy("voter", "clue").agg(
        F.max(F.struct("weight", "short_name")).alias("top"),
        F.sum("weight").alias("total"),
    )
    purity = F.col("top.weight") / (F.col("total") + 1)
    # Use integer votes so sums are deterministic regardless of aggregation order.
    vote = F.round(100 * purity * purity * F.least(F.length("clue"), F.lit(12))).cast(
        "long"
    )
    return materialize(
        key_stats.select(
            "voter", "clue", F.col("top.short_name").alias("code"), vote.alias("vote")
        )
    )


def _get_top_codes(spellings: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the top-voted code and its calibration features per spelling and voter."""
    word_votes = (
        lookup(_with_word_features(spellings), votes, ["voter", "clue"])
        .groupBy("spelling", "voter", "code", "word")
        .agg(F.max("vote").alias("vote"))
    )
    code_votes = word_votes.groupBy("spelling", "voter", "code").agg(
        F.sum("vote").alias("votes"), F.max("vote").alias("best_word")
    )
    has_code = F.col("code").isNotNull()
    vote_totals = code_votes.groupBy("spelling", "voter").agg(
        F.max(F.when(has_code, F.struct("votes", "code", "best_word"))).alias("leader"),
        F.sum("votes").alias("all_votes"),
        F.sum(F.when(has_code, 0).otherwise(F.col("votes"))).alias("unknown_vote"),
    )
    return vote_totals.dropna(subset="leader").select(
        "spelling",
        "voter",
        "leader.code",
        F.log1p("leader.votes").alias("strength"),
        (F.col("leader.votes") / (F.col("all_votes") + 1)).alias("dominance"),
        "leader.best_word",
        "unknown_vote",
    )
