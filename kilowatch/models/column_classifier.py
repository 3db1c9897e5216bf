"""Classification of tariff columns by their values, for files whose sender has renamed the headers.

Features describe the format and first word of a column's values, and how its dates and numbers
compare with the file's other columns. Column name and position are not used as features.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once
from kilowatch.functions.dates import coerce_date
from kilowatch.functions.names import country_code, normalize_name
from kilowatch.functions.numbers import parse_price
from kilowatch.operators.joins import get_shuffle_partitions
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.workspace import materialize

LABELS = (*TARIFF_COLUMNS, "other")
_WORD_BUCKETS = 16
_MISSING_SENTINEL = -1e6


def extract_column_features(lines: DataFrame) -> DataFrame:
    """Return ``path``, ``col_no``, ``header`` and ``features`` for each file column with a non-null value."""
    cells = lines.select(
        "path", "names", F.posexplode("cells").alias("position", "value")
    ).dropna(subset="value")
    column_keys = [
        "path",
        (F.col("position") + 1).alias("col_no"),
        F.get("names", "position").alias("header"),
    ]
    value_counts = with_columns_once(
        cells.groupBy(*column_keys, "value").count(),
        {
            "day": F.unix_date(
                F.coalesce(coerce_date("value"), coerce_date("value", day_first=True))
            ),
            "magnitude": F.round(100 * F.log10(parse_price("value"))).cast("long"),
            "word": F.pmod(
                F.xxhash64(normalize_name(F.substring_index(F.trim("value"), " ", 1))),
                F.lit(_WORD_BUCKETS),
            ),
        },
    )
    value, weight = F.col("value"), F.col("count")

    def weighted_mean(metric: Column) -> Column:
        return F.try_divide(
            F.sum(metric.cast("long") * weight),
            F.sum(F.when(metric.isNotNull(), weight)),
        )

    is_text = ~value.rlike(r"\d")
    format_features = [
        value.rlike(r"^\s*\d+[/-]\d+[/-]\d+"),
        F.col("magnitude").isNotNull(),
        value.rlike(r"^\s*(\d+-\d+|>\d+)\s*$"),
        country_code(F.initcap(F.trim(value))).isNotNull(),
        is_text,
        value == F.upper(value),
        F.length(value),
        F.regexp_count(value, F.lit(r"\S+")),
        F.length(F.regexp_extract(value, r"[.,](\d+)\s*$", 1)),
        *[is_text & (F.col("word") == bucket) for bucket in range(_WORD_BUCKETS)],
    ]
    # Cap dates so the open-ended sentinel 12/31/9999 does not dominate the mean.
    capped_day = F.when(
        F.col("day").isNotNull(),
        F.least("day", F.unix_date(F.lit("2100-01-01").cast("date"))),
    )
    column_stats = value_counts.groupBy("path", "col_no", "header").agg(
        F.array(*map(weighted_mean, format_features)).alias("shapes"),
        F.sum(weight).alias("filled"),
        F.count("*").alias("distinct"),
        weighted_mean(capped_day).alias("day"),
        weighted_mean(F.col("magnitude")).alias("magnitude"),
    )
    file_window = Window.partitionBy("path")
    relative_features = [
        F.col("distinct"),
        F.col("distinct") / F.col("filled"),
        F.col("filled") / F.max("filled").over(file_window),
        *[
            F.col(name) - agg_func(name).over(file_window)
            for name in ("day", "magnitude")
            for agg_func in (F.min, F.max)
        ],
        F.col("magnitude"),
        F.count("magnitude").over(file_window),
    ]
    features = F.concat(
        "shapes",
        F.array(
            *[
                F.coalesce(feature.cast("double"), F.lit(_MISSING_SENTINEL))
                for feature in relative_features
            ]
        ),
    )
    return materialize(
        column_stats.select("path", "col_no", "header", features.alias("features"))
    )


def classify_columns(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train on ``labelled`` columns, using headers as labels, and return ``predicted`` for the ``unlabelled`` ones."""
    if labelled.isEmpty():
        return unlabelled.select(
            "path", "col_no", "header", F.lit("other").alias("predicted")
        )
    labels = F.lit(list(LABELS))
    label_index = (
        F.array_position(
            labels,
            F.when(F.col("header").isin(*TARIFF_COLUMNS), F.col("header")).otherwise(
                "other"
            ),
        )
        - 1
    )
    # Random forest sampling depends on row position, so fix partitioning and order for reproducible training.
    repartitioned = labelled.repartition(
        get_shuffle_partitions(labelled.sparkSession), "path"
    ).sortWithinPartitions("path", "col_no")
    training = repartitioned.select(
        array_to_vector("features").alias("vector"),
        label_index.cast("double").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
        ),
    )
    classifier = RandomForestClassifier(
        featuresCol="vector",
        numTrees=12,
        maxDepth=9,
        featureSubsetStrategy="0.4",
        seed=1,
    )
    predictions = classifier.fit(materialize(training)).transform(
        unlabelled.withColumn("vector", array_to_vector("features"))
    )
    return predictions.select(
        "path",
        "col_no",
        "header",
        F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
    )
