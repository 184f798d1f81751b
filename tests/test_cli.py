"""The command-line entry point lists jobs and writes a job's result."""

import tempfile

from campuspulse.__main__ import JOBS, main


def test_list_and_run(spark, data_dir, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    out = tempfile.mkdtemp(prefix="cli-") + "/totals"
    main(["privacy_totals", f"{data_dir}/sf0.01", "--out", out])
    assert spark.read.parquet(out).collect() == JOBS["privacy_totals"](spark, f"{data_dir}/sf0.01").collect()
