from tallyhouse.llm.__main__ import JOBS, main
from tests.support import assert_same_rows


def test_cli_registers_all_jobs_and_writes_output(spark, sample_dir, tmp_path):
    assert len(JOBS) == 10
    main(["nearest_vectors", "--data", sample_dir, "--output", str(tmp_path / "hits")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "hits")),
        JOBS["nearest_vectors"](spark, sample_dir),
    )
