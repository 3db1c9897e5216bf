"""An exact edit-distance join that uses blocking keys to avoid a cross join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize

# The number of deletion variants is polynomial in the length, so longer strings use segment keys.
_LONG_TEXT_LENGTH = 40
# A segment key shared by more entries than this is not selective enough, so its bucket is subdivided.
_LARGE_BUCKET_SIZE = 32


def find_fuzzy_matches(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (``probe``, ``entry``) pairs with a Levenshtein ``distance`` of at most ``max_distance``.

    Both inputs must have a single column of distinct names.
    """
    scored_pairs = (
        generate_candidate_pairs(probes, entries, max_distance)
        .groupBy("probe", "entry")
        .agg(F.levenshtein("probe", "entry", max_distance).alias("distance"))
    )
    return scored_pairs.filter(F.col("distance") >= 0)


def generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the (``probe``, ``entry``) pairs within ``max_distance``, possibly with duplicates.

    Short strings use symmetric deletion: matches become equal after up to ``max_distance`` deletions from
    each, and only similar strings share a variant. Long entries are split into ``max_distance + 1`` segments,
    one of which must appear unchanged in a matching probe. If many entries share a segment, such as a common
    prefix, that segment and the bucket's common affixes are stripped and the process repeats on ``rest``.
    """
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    length = F.length("rest")
    candidate_dfs = []
    probes, entries = (
        names.toDF("name").select(
            "name", F.col("name").alias("rest"), F.lit(0).cast("long").alias("bucket")
        )
        for names in (probes, entries)
    )
    while True:
        probes, entries = probes.repartition(
            num_partitions, "name"
        ), entries.repartition(num_partitions, "name")
        probe_segments = _segment_keys(
            probes.filter(length > _LONG_TEXT_LENGTH - max_distance),
            max_distance,
            slack=max_distance,
        )
        entry_segments = _segment_keys(
            entries.filter(length > _LONG_TEXT_LENGTH), max_distance, slack=0
        )
        hot_keys = materialize(
            entry_segments.groupBy("key")
            .count()
            .filter(F.col("count") > _LARGE_BUCKET_SIZE)
            .select("key")
        )
        is_last_iteration = hot_keys.isEmpty()

        selective_segments = (
            entry_segments
            if is_last_iteration
            else lookup(entry_segments, hot_keys, "key", "anti")
        )
        entry_keys = _deletion_keys(
            entries.filter(length <= _LONG_TEXT_LENGTH), max_distance
        ).union(selective_segments.select("name", "key"))
        probe_keys = _deletion_keys(
            probes.filter(length <= _LONG_TEXT_LENGTH + max_distance), max_distance
        ).union(probe_segments.select("name", "key"))
        # Force a sort-merge join: Spark estimates size from the unexploded names and could wrongly broadcast.
        candidate_dfs.append(
            probe_keys.toDF("probe", "key")
            .join(entry_keys.toDF("entry", "key").hint("merge"), "key")
            .drop("key")
        )
        if is_last_iteration:
            return reduce(DataFrame.union, candidate_dfs)

        all_segments = probe_segments.withColumn("is_entry", F.lit(False)).union(
            entry_segments.withColumn("is_entry", F.lit(True))
        )
        bucket_members = _strip_common_affixes(
            materialize(lookup(all_segments, hot_keys, "key", "semi").distinct())
        )
        probes, entries = (
            bucket_members.filter(F.col("is_entry") == is_entry).drop("is_entry")
            for is_entry in (False, True)
        )


def _deletion_keys(df: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a blocking key for each variant with up to ``max_deletions`` characters deleted, left to right."""
    variants = df.withColumn("at", F.lit(1))
    for _ in range(max_deletions):
        # Deleting past the last character is a no-op, which keeps variants with fewer deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", F.overlay("rest", F.lit(""), "at", 1))
    return variants.select("name", F.xxhash64("bucket", "rest").alias("key"))


def _segment_keys(df: DataFrame, max_distance: int, slack: int) -> DataFrame:
    """Generate a blocking key for each of ``max_distance + 1`` segments, with the remaining text in ``rest``.

    ``slack`` is the maximum difference allowed in the other string's length and segment position.
    """
    offsets = F.sequence(F.lit(-slack), F.lit(slack))
    candidate_segments = (
        df.withColumn(
            "size",
            F.explode(F.transform(offsets, lambda offset: F.length("rest") + offset)),
        )
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("shift", F.explode(offsets))
    )
    start, end = (
        F.floor((F.col("segment") + step) * F.col("size") / (max_distance + 1)).cast(
            "int"
        )
        for step in (0, 1)
    )
    position = start + F.col("shift") + 1
    width = end - start
    key = F.xxhash64("bucket", "size", "segment", F.col("rest").substr(position, width))
    is_in_bounds = (position >= 1) & (position + width - 1 <= F.length("rest"))
    return candidate_segments.filter(is_in_bounds).select(
        "name",
        F.overlay("rest", F.lit(""), position, width).alias("rest"),
        key.alias("key"),
    )


def _strip_common_affixes(bucket_members: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a bucket. This preserves edit distances."""

    def common_prefix_length(text: Column) -> Column:
        min_text, max_text = F.min(text), F.max(text)
        prefix_lengths = F.sequence(F.lit(0), F.length(min_text))
        return (
            F.size(
                F.filter(
                    prefix_lengths,
                    lambda length: F.startswith(max_text, F.left(min_text, length)),
                )
            )
            - 1
        )

    rest = F.col("rest")
    affix_lengths = bucket_members.groupBy("key").agg(
        common_prefix_length(rest).alias("opening"),
        common_prefix_length(F.reverse(rest)).alias("ending"),
        F.min(F.length(rest)).alias("least"),
    )
    suffix_length = F.least("ending", F.col("least") - F.col("opening"))
    stripped = rest.substr(
        F.col("opening") + 1, F.length(rest) - F.col("opening") - suffix_length
    )
    return lookup(bucket_members, materialize(affix_lengths), "key").select(
        "name", stripped.alias("rest"), F.col("key").alias("bucket"), "is_entry"
    )
