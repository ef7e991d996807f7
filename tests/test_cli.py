"""The command line runs a named job and refuses to replace an existing output."""

import pytest

from ledgerlake.__main__ import main
from tests.support import compare_rows, data_dir


def test_run_writes_the_job_result(spark, tmp_path):
    from ledgerlake.plans.reports import transaction_type_summary

    folder = data_dir("sf0.001")
    out = str(tmp_path / "out")
    main(["run", "plans.reports.transaction_type_summary", folder, out])
    written = spark.read.parquet(out)
    expected = transaction_type_summary(spark, folder)
    compare_rows(written.collect(), expected.select(*written.columns).collect(), written.columns)
    with pytest.raises(Exception):
        main(["run", "plans.reports.transaction_type_summary", folder, out])
