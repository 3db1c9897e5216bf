"""Consistency checks across landed files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions import paths
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources.sheets import Sheets


def detect_header_drift(drops: DataFrame, sheets: Sheets) -> DataFrame:
    """Compare each readable drop's header with that of the feed's previous readable drop.

    ``missing`` lists the tariff columns absent from the file, which would be loaded as null.
    """
    headers = drops.select("path", "feed", "drop_date").join(sheets.readable, "path")
    window = Window.partitionBy("feed").orderBy("drop_date", "path")
    headers_with_previous = headers.withColumn(
        "names", F.transform("header", lambda name: F.lower(name))
    ).withColumns(
        {
            "previous_path": F.lag("path").over(window),
            "before": F.coalesce(F.lag("names").over(window), "names"),
        }
    )
    return headers_with_previous.select(
        "path",
        "feed",
        "previous_path",
        F.sort_array(F.array_except("names", "before")).alias("added"),
        F.sort_array(F.array_except("before", "names")).alias("removed"),
        (
            F.array_intersect("names", "before") != F.array_intersect("before", "names")
        ).alias("reordered"),
        F.array_except(F.lit(sorted(TARIFF_COLUMNS)), "names").alias("missing"),
    )


def find_workbook_csv_pairs(files: DataFrame) -> DataFrame:
    """Find workbooks with a matching CSV in the same folder. Return each file's ``path``, keyed by ``workbook``."""
    file_paths = files.select("path")
    workbooks = file_paths.filter(paths.is_workbook("path")).select(
        F.col("path").alias("workbook"), paths.csv_path("path").alias("path")
    )
    return workbooks.join(file_paths, "path").select(
        "workbook", F.explode(F.array("workbook", "path")).alias("path")
    )


def compare_workbook_csv_pairs(sheets: Sheets) -> DataFrame:
    """Reconcile each readable workbook with its matching CSV, counting the lines found in only one.

    Lines are compared by exact string match on the tariff columns, ignoring order and counting duplicates.
    """
    is_workbook = paths.is_workbook("path")
    workbook_path = F.regexp_replace("path", r"\.csv\z", ".xlsx").alias("workbook")
    line_counts = sheets.lines.groupBy(workbook_path, *TARIFF_COLUMNS).agg(
        F.count_if(is_workbook).alias("in_workbook"),
        F.count_if(~is_workbook).alias("in_csv"),
    )
    count_diff = F.col("in_workbook") - F.col("in_csv")
    pair_counts = line_counts.groupBy("workbook").agg(
        F.sum("in_workbook").alias("workbook_lines"),
        F.sum("in_csv").alias("csv_lines"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("only_in_workbook"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_in_csv"),
    )
    pairs = (
        find_workbook_csv_pairs(sheets.readable)
        .filter(is_workbook)
        .join(pair_counts, "workbook", "left")
        .drop("workbook")
        .fillna(0)
    )
    return pairs.withColumn(
        "same", F.col("only_in_workbook") + F.col("only_in_csv") == 0
    )
