"""A standardised history whose supplier codes are updated incrementally when the alias dictionary changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.operators.conform import standardize, with_short_name
from kilowatch.operators.joins import lookup
from kilowatch.operators.tariffs import DROP_KEY
from kilowatch.profile import SHORT_NAME, STANDARD_NAMES, UNKNOWN_SUPPLIER
from kilowatch.sources import filesystem, sinks
from kilowatch.sources.versions import PartitionedTable
from kilowatch.workspace import materialize

LINES_PER_PART = 5_000_000
_SPELLING = STANDARD_NAMES["proveedor"]
_PART = "_part"
# A new history of any size hashes known spellings into at least this many partitions, and unknown ones into an eighth as many.
_LEAST_PARTS, _UNKNOWN_SHARE = 512, 8
_LOG_SCHEMA = "line_id bigint, feed string, drop_date date, spelling string, old_code string, new_code string, version int"


class CodedHistory:
    """The history written to ``folder`` by `create`, with a change log of its supplier codes.

    Each load is partitioned by supplier spelling, with up to about ``part_lines`` lines per partition, because
    an alias change affects exactly the lines with that spelling. Unmapped spellings, which are the most
    likely to change, get separate partitions, as does any spelling large enough to fill one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part_lines: int = LINES_PER_PART
    ):
        self.spark = spark
        self._log = f"{folder}/log"
        self._part_lines = part_lines
        self._table = PartitionedTable(
            spark,
            folder,
            sinks.read_snapshot(spark, f"{folder}/columns").schema.add(
                _PART, "integer"
            ),
            "part",
        )

    @classmethod
    def create(
        cls,
        lines: DataFrame,
        aliases: DataFrame,
        folder: str,
        part_lines: int = LINES_PER_PART,
    ) -> "CodedHistory":
        """Standardise raw lines into a new history. The folder must not already contain a committed one."""
        spark = lines.sparkSession
        if (
            filesystem.exists(spark, f"{folder}/index")
            and cls(spark, folder)._table.version() >= 0
        ):
            raise FileExistsError(f"{folder} holds a history already")
        standardized_df = standardize(lines, aliases, hashed=True)
        sinks.write_snapshot(standardized_df.limit(0), f"{folder}/columns")
        filesystem.make_folder(spark, f"{folder}/log")
        history = cls(spark, folder, part_lines)
        partitioned_df = history._in_new_parts(standardized_df, _LEAST_PARTS)
        history._table.replace(partitioned_df, F.col(_PART), _parts(partitioned_df), 0)
        return history

    def lines(self) -> DataFrame:
        return self._table.read().drop(_PART)

    def log(self) -> DataFrame:
        """Return the change log: one row per changed line and ``version``, with its ``old_code`` and ``new_code``."""
        return (
            self.spark.read.schema(_LOG_SCHEMA)
            .parquet(self._log)
            .filter(F.col("version") <= self._table.version())
        )

    def load(self, lines: DataFrame, aliases: DataFrame) -> None:
        """Upsert the drops in these raw lines, replacing any stored drop with the same feed and date.

        Stored lines are restated first, so all lines use the same dictionary. New lines are written to
        new partitions. Only partitions containing a replaced drop are rewritten, and reloading creates no duplicates.
        """
        self.restate(aliases)
        partitioned_df = self._in_new_parts(standardize(lines, aliases, hashed=True), 1)
        version = self._table.version() + 1
        if not (new_partitions := _parts(partitioned_df)):
            return
        # Clear any log that an interrupted update left under this version, so it is not committed with this load.
        sinks.write_snapshot(
            self.log().drop("version").limit(0), f"{self._log}/version={version}"
        )
        drop_key = F.struct(*DROP_KEY).alias("drop")
        incoming_keys = materialize(lines.select(drop_key).distinct())
        affected_partitions = _parts(
            lookup(
                self._table.read().select(_PART, drop_key),
                incoming_keys,
                "drop",
                "semi",
            )
        )
        retained_df = lookup(
            self._table.read(affected_partitions).select("*", drop_key),
            incoming_keys,
            "drop",
            "anti",
        ).drop("drop")
        retained_partitions = _parts(retained_df)
        self._table.replace(
            retained_df.unionByName(partitioned_df),
            F.col(_PART),
            retained_partitions | new_partitions,
            version,
            emptied=affected_partitions - retained_partitions,
        )

    def restate(self, aliases: DataFrame) -> None:
        """Update supplier codes to match ``aliases``, rewriting only the partitions that change.

        The change log and new partitions are staged and then committed atomically, so an
        interrupted update has no effect and a repeated one is a no-op.
        """
        version = self._table.version() + 1
        current_codes = self._table.read().select(
            _PART,
            "line_id",
            *DROP_KEY,
            F.col(_SPELLING).alias("spelling"),
            F.col(SHORT_NAME).alias("old_code"),
        )
        changes = with_short_name(
            current_codes, aliases, "spelling", "new_code", hashed=True
        ).filter(F.col("old_code") != F.col("new_code"))
        if changes.isEmpty():
            return
        affected_partitions = _parts(
            sinks.write_snapshot(changes, f"{self._log}/version={version}")
        )
        restated_df = with_short_name(
            self._table.read(affected_partitions),
            aliases,
            _SPELLING,
            SHORT_NAME,
            hashed=True,
        )
        self._table.replace(restated_df, F.col(_PART), affected_partitions, version)

    def _in_new_parts(self, lines: DataFrame, min_partitions: int) -> DataFrame:
        """Assign partition IDs above all existing ones by hashing the spelling. Skewed spellings are salted across dedicated partitions."""
        spelling_hash = F.xxhash64(_SPELLING).alias("_spelling")
        is_unknown = F.col(SHORT_NAME) == UNKNOWN_SUPPLIER
        counts = materialize(
            lines.groupBy(spelling_hash, is_unknown.alias("unknown")).count()
        )
        is_skewed = F.col("count") > self._part_lines
        totals = dict(
            counts.filter(~is_skewed).groupBy("unknown").sum("count").collect()
        )
        first_partition_id = max(self._table.parts(), default=-1) + 1
        num_known_partitions = max(
            totals.get(False, 0) // self._part_lines + 1, min_partitions
        )
        num_unknown_partitions = max(
            totals.get(True, 0) // self._part_lines + 1,
            min_partitions // _UNKNOWN_SHARE,
        )

        hash_bucket = F.when(
            is_unknown,
            num_known_partitions + F.pmod("_spelling", F.lit(num_unknown_partitions)),
        ).otherwise(F.pmod("_spelling", F.lit(num_known_partitions)))
        num_salts = F.ceil(F.col("count") / self._part_lines)
        # This window runs in a single task, but there are fewer skewed spellings than partitions.
        start_offset = (
            num_known_partitions
            + num_unknown_partitions
            + F.sum(num_salts).over(Window.orderBy("_spelling"))
            - num_salts
        )
        skewed_keys = materialize(
            counts.filter(is_skewed).select(
                "_spelling", start_offset.alias("_start"), num_salts.alias("_parts")
            )
        )
        partition_id = first_partition_id + F.coalesce(
            F.col("_start") + F.pmod(F.xxhash64("line_id"), F.col("_parts")),
            hash_bucket,
        )
        joined_df = lookup(
            lines.select("*", spelling_hash),
            skewed_keys,
            "_spelling",
            "left",
            sizes=counts,
            hashed=True,
        )
        return joined_df.withColumn(_PART, partition_id.cast("int")).drop(
            "_spelling", "_start", "_parts"
        )


def _parts(df: DataFrame) -> set[int]:
    return {row[0] for row in df.select(_PART).distinct().collect()}
