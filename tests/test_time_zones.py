"""Hashed keys must not depend on the time zone of the machine that builds them."""

import os
import subprocess
import sys

import pytest

PRINT_KEYS = """
import sys
from innkeep.jobs.context import Warehouse
from innkeep.session import build_session

spark = build_session("local[2]", extra={"spark.sql.shuffle.partitions": "2"})
spark.sparkContext.setLogLevel("ERROR")
versions = Warehouse(spark, sys.argv[1]).dim_property
rows = versions.selectExpr("property_key", "cast(valid_from as string) as valid_from").collect()
print("\\n".join(sorted(f"KEY {r.property_key} {r.valid_from}" for r in rows)))
"""


@pytest.mark.parametrize("zone", ["America/New_York"])
def test_property_keys_are_the_same_in_every_time_zone(small, zone):
    def keys(tz: str) -> list[str]:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        env = {**os.environ, "TZ": tz, "PYTHONPATH": root}
        out = subprocess.run([sys.executable, "-c", PRINT_KEYS, small], env=env, check=True,
                             capture_output=True, text=True, timeout=300).stdout
        return [line for line in out.splitlines() if line.startswith("KEY ")]

    at_utc = keys("UTC")
    assert any("2026-07-01 00:00:00" in line for line in at_utc)
    assert keys(zone) == at_utc
