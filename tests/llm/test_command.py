from airledger.llm.__main__ import main
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import write_corpus


def test_cli_runs_job_and_writes_output(spark, tmp_path):
    files = [(1, "LICENSE", "Released under the MIT License."), (2, "a/b.txt", "text")]
    main(["file_licenses", write_corpus(tmp_path, files=files), str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(result_df, "license", "basis") == [
        ("MIT", "inherited"),
        ("MIT", "license_file"),
    ]
