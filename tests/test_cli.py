import os

from sparkwright.__main__ import jobs, main


def test_job_listing_covers_plans():
    table = jobs()
    assert "log_text.top_words" in table and "links.pagerank" in table
    assert all(name.count(".") == 1 for name in table)


def test_run_writes_result(sf001, tmp_path, capsys):
    out = str(tmp_path / "top")
    main(["log_text.top_words", sf001, "--out", out, "--master", "local[2]"])
    assert any(name.endswith(".parquet") for name in os.listdir(out))
