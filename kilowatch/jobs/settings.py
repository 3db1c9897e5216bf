"""Job configuration and output paths."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import coerce_date, find_invalid_patterns
from kilowatch.functions.paths import feed_from_folder_prefix, is_workbook
from kilowatch.operators.joins import lookup
from kilowatch.profile import DATE_FORMATS, DEFAULT_NAMING, NamingConvention
from kilowatch.sources import filesystem
from kilowatch.sources.landing import DEFAULT_COMPRESSIONS, LandingFolder
from kilowatch.sources.tables import load_aliases, load_feeds

DEFAULT_TABLE = "kilowatch.rates"


@dataclass(frozen=True)
class Settings:
    """Job settings. With ``strict``, a failed feed aborts the run; otherwise it is reported and skipped.

    ``day_first_feeds`` and ``date_formats`` (Spark datetime patterns by feed) configure additional date
    formats for a feed's workbooks. If many feeds declare formats, add a ``date_formats`` array column to
    ``feeds`` instead, which is joined to the files. Declared formats are tried first, in order.
    ``compressed`` lists the file extensions to decompress; any other non-workbook file is read as plain CSV.
    Streaming jobs wait until a file has been unmodified for ``quiet_seconds``, since a partially written CSV file looks complete.
    """

    feeds: DataFrame
    aliases: DataFrame
    table: str = DEFAULT_TABLE
    naming: NamingConvention = DEFAULT_NAMING
    day_first_feeds: tuple[str, ...] = ()
    strict: bool = False
    date_formats: Mapping[str, Sequence[str]] = field(default_factory=dict)
    compressed: tuple[str, ...] = DEFAULT_COMPRESSIONS
    quiet_seconds: float = 0

    @classmethod
    def default(cls, spark: SparkSession) -> "Settings":
        return cls(load_feeds(spark), load_aliases(spark))

    def landing_folder(
        self, spark: SparkSession, root: str, manifest: DataFrame | None = None
    ) -> LandingFolder:
        return LandingFolder(spark, root, compressed=self.compressed, manifest=manifest)

    def read(self, landing: LandingFolder, drops: DataFrame) -> DataFrame:
        """Read each ``path`` into `sheets` rows using the settings of its ``feed``. All jobs read drops through this method.

        If a feed declares a pattern that Spark rejects, its workbooks are reported as unreadable. Other files are unaffected.
        """
        drops = self._with_date_formats(drops.select("path", "feed"))
        if not self._unusable:
            return landing.read(drops, self.read_date)
        invalid_pattern = F.when(
            is_workbook("path"),
            F.array_min(
                F.array_intersect(self._patterns(), F.lit(sorted(self._unusable)))
            ),
        )
        errors = drops.select(
            "path",
            F.lit(0).cast("long").alias("row_no"),
            F.concat(F.lit("not a date format: "), invalid_pattern).alias("problem"),
        )
        return landing.read(
            drops.filter(invalid_pattern.isNull()), self.read_date
        ).unionByName(errors.dropna(), allowMissingColumns=True)

    def with_reading_rules(self, drops: DataFrame) -> DataFrame:
        """Add ``rules``, a hash of all settings that affect how `read` parses the files of each ``feed``."""
        rules_hash = F.xxhash64(
            self._patterns(),
            F.col("feed").isin(list(self.day_first_feeds)),
            F.lit(" ".join(sorted(self.compressed))),
        )
        return (
            self._with_date_formats(drops)
            .withColumn("rules", rules_hash)
            .drop(DATE_FORMATS)
        )

    def read_date(self, cell: Column) -> Column:
        """Parse a workbook cell as a date, using the formats of the feed that its ``path`` belongs to."""
        parsed_date = coerce_date(cell)
        for feed in sorted({*self.day_first_feeds, *self.date_formats}):
            formats = [
                pattern
                for pattern in self.date_formats.get(feed, ())
                if pattern not in self._unusable
            ]
            parsed_date = F.when(
                feed_from_folder_prefix("path", self.naming) == feed,
                coerce_date(cell, feed in self.day_first_feeds, formats),
            ).otherwise(parsed_date)
        return parsed_date

    def _with_date_formats(self, drops: DataFrame) -> DataFrame:
        if DATE_FORMATS not in self.feeds.columns:
            return drops
        return lookup(drops, self.feeds.select("feed", DATE_FORMATS), "feed", "left")

    def _patterns(self) -> Column:
        """Return all date patterns declared for a drop's feed, in the feeds table or in ``date_formats``."""
        pattern_arrays = [
            F.col(name) for name in self.feeds.columns if name == DATE_FORMATS
        ]
        pattern_arrays += [
            F.when(F.col("feed") == feed, F.lit(list(formats)))
            for feed, formats in self.date_formats.items()
            if formats
        ]
        return F.flatten(
            F.array_compact(F.array(F.array().cast("array<string>"), *pattern_arrays))
        )

    @cached_property
    def _unusable(self) -> set[str]:
        patterns = {
            pattern for formats in self.date_formats.values() for pattern in formats
        }
        if DATE_FORMATS in self.feeds.columns:
            patterns |= {
                row[0]
                for row in self.feeds.select(F.explode(DATE_FORMATS))
                .dropna()
                .distinct()
                .collect()
            }
        return find_invalid_patterns(self.feeds.sparkSession, patterns)


class Outputs:
    """The folders under an output root. Jobs overwrite these folders, never the root itself."""

    def __init__(self, root: str):
        self.root = root = root.rstrip("/")
        self.raw = f"{root}/raw"
        self.standardized = f"{root}/standardized"
        self.feed_reports = f"{root}/feed_reports"
        self.exports = f"{root}/exports"
        self.outbox = f"{root}/outbox"
        self.converted = f"{root}/converted"
        self.conversion_reports = f"{root}/conversion_reports"
        self.history = f"{root}/history"
        self.file_quarantine = f"{root}/file_quarantine"
        self.incremental = f"{root}/incremental"
        self.mirror = f"{root}/mirror"
        self.bulk = f"{root}/bulk"

    @classmethod
    def apart_from(cls, spark: SparkSession, landing: str, root: str) -> "Outputs":
        """Build the output paths, rejecting a root that overlaps the landing folder, whose files must never be modified."""
        source, target = (
            filesystem.qualify_path(spark, folder).rstrip("/") + "/"
            for folder in (landing, root)
        )
        if source.startswith(target) or target.startswith(source):
            raise ValueError(
                f"The landing folder {landing} and the output root {root} must not contain each other"
            )
        return cls(root)


def new_run_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
