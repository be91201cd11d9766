"""The command line runs a job over a folder of tables."""

import os

from anemo.__main__ import main


def test_job_writes_its_result(spark, small, scratch):
    out = os.path.join(scratch, "bins")
    assert main(["power_curve_bins", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
