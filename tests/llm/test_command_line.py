from rollbook.cli import main
from rollbook.storage import read_report
from tests.comparing import read_table_rows


def test_cli_runs_corpus_query_by_name_and_writes_result(spark, small, tmp_path):
    main(
        ["benchmark_contamination", "--data-dir", small, "--output-dir", str(tmp_path)],
        packages=["llm"],
    )
    report_df = read_report(spark, str(tmp_path / "benchmark_contamination"))
    assert report_df.count() == len(read_table_rows(small, "documents"))
