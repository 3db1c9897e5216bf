"""Test that jobs run with the package available only on the driver and leave the catalog unchanged."""

import os
import subprocess
import sys
from pathlib import Path

import kilowatch

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from kilowatch.plans.landing import refresh_and_check
from kilowatch.session import session_builder

spark = session_builder().master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", "shared").getOrCreate()
print(refresh_and_check(spark, sys.argv[2]).where("outcome = 'loaded'").count() > 0, spark.catalog.listTables("kilowatch_scratch"))
"""


def test_daily_run_does_not_require_package_on_executors(odd_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(kilowatch.__file__).parents[1]),
        odd_dir,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.splitlines()[-1:] == ["True []"], result.stderr[-3000:]
