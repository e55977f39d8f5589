"""The command line publishes a table that equals the entry point's result."""

import os

from revlens import batch
from revlens.__main__ import main
from revlens.testing import normalise


def test_table_command_writes_the_table(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "lead_score")
    main(["table", "lead_score", "--source", folder, "--out", out])
    written = spark.read.parquet(out)
    assert normalise(written.collect()) == normalise(batch.lead_score(spark, folder).collect())
