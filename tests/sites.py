"""Helpers for running the file jobs on synthetic drops in isolated landing and output folders."""

import json
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

from kilowatch.jobs.daily import DailyRun
from kilowatch.jobs.settings import Settings
from kilowatch.sources import sinks
from tests.archives import make_csv, land, make_workbook

HEADER = ["fecha_de_reporte", "pais", "proveedor", "inicio_tarifa", "fin_tarifa"]
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 30)


def drop(*ends: str, supplier: str = "ENEE", **extra_columns: str) -> list[list[str]]:
    """Build a header row followed by one data row per end date."""
    return [HEADER + list(extra_columns)] + [
        [
            "1/1/2024",
            "Honduras",
            supplier,
            "1/1/2024",
            end_date,
            *extra_columns.values(),
        ]
        for end_date in ends
    ]


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class Site:
    """Test environment with its own landing folder, output root and table, using the default feeds."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.settings = replace(
            Settings.default(spark), table=f"test_{uuid.uuid4().hex}.rates"
        )

    def land(self, files: dict[str, list | bytes]) -> "Site":
        """Write each file to its feed's landing folder, inferred from a name such as ``hn_20240101.csv``."""
        for name, rows in files.items():
            content = (
                rows
                if isinstance(rows, bytes)
                else make_workbook(rows) if name.endswith(".xlsx") else make_csv(rows)
            )
            land(self.landing, {f"rates_{name[:2]}/rate_{name}": content})
        return self

    def run(self, run_id: str = "run", as_of: date = JUNE, **overrides) -> DailyRun:
        return DailyRun(
            self.spark,
            str(self.landing),
            self.output,
            as_of,
            run_id,
            replace(self.settings, **overrides),
        )

    def alerts(self) -> dict[str, dict]:
        alerts = sinks.read_outbox(self.spark, f"{self.output}/outbox").collect()
        assert len({alert.run_id for alert in alerts}) == len(alerts)
        return {alert.run_id: json.loads(alert.payload) for alert in alerts}

    def ends(self) -> list[date]:
        return sorted(
            row.INV_PBL_RT_END
            for row in self.spark.table(self.settings.table).collect()
        )
