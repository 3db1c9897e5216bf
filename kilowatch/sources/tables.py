"""Readers for tariff archive tables and job configuration tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.profile import (
    DATE_FORMATS,
    DEFAULT_FEEDS,
    DEFAULT_SUPPLIERS,
    TARIFF_COLUMNS,
)
from kilowatch.session import get_size_setting, with_settings

# A line takes about 10 bytes in Parquet but 200 to 400 in a sort, so Spark's default 128 MB split would expand to gigabytes.
SPLIT_BYTES = 16 * 1024 * 1024
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

SCHEMAS = {
    "feeds": "feed string, workbook boolean",
    "supplier_aliases": "full_name string, short_name string",
    "spelling_reviews": "review_id bigint, spelling string, short_name string, reviewed_on date",
    "drop_files": "path string, modified_at timestamp_ntz, content binary",
    "drop_uploads": "upload_id bigint, path string, size_bytes bigint, uploaded_at timestamp_ntz, checksum string",
    "rate_lines": "line_id bigint, feed string, drop_date date, arrived_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in (*TARIFF_COLUMNS, "observaciones")),
}


@dataclass(frozen=True)
class Archive:
    """A folder with one Parquet table, ``<name>.parquet``, for each entry of `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def spread(self, name: str) -> DataFrame:
        """Like `read`, but partitioned for jobs with expensive per-row processing.

        Each task reads at most `SPLIT_BYTES`, or one row group, so task memory does not grow with the
        table. If the input splits would leave half the cores idle, the table is repartitioned across all
        cores. Larger tables are read without a shuffle.
        """
        scan_session = with_settings(
            self.spark,
            {
                _SPLIT_SETTING: min(
                    SPLIT_BYTES, get_size_setting(self.spark, _SPLIT_SETTING)
                )
            },
        )
        # A scan uses the split size of the session that created it, while a union inherits the session of its left side.
        df = (
            self.read(name)
            .limit(0)
            .union(Archive(scan_session, self.folder).read(name))
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df
            if 2 * df.rdd.getNumPartitions() > num_cores
            else df.repartition(num_cores, df.columns[0])
        )


def load_feeds(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the feed configuration from Parquet, including ``date_formats`` if present, or the defaults if no path is given."""
    has_date_formats = (
        path is not None and DATE_FORMATS in spark.read.parquet(path).columns
    )
    return _load_settings(
        spark,
        path,
        SCHEMAS["feeds"]
        + (f", {DATE_FORMATS} array<string>" if has_date_formats else ""),
        DEFAULT_FEEDS,
    )


def load_aliases(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the supplier aliases from Parquet, or the defaults if no path is given."""
    return _load_settings(spark, path, SCHEMAS["supplier_aliases"], DEFAULT_SUPPLIERS)


def _load_settings(
    spark: SparkSession, path: str | None, schema: str, default: dict
) -> DataFrame:
    if path is None:
        return spark.createDataFrame(list(default.items()), schema)
    df = spark.read.schema(schema).parquet(path)
    key = df.columns[0]
    # A duplicate join key would duplicate every line that matches it.
    duplicate = df.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"{path} lists the {key} {duplicate[key]!r} more than once")
    return df
