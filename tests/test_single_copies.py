"""Large intermediate rows are not copied to the checkpoint folder where nothing needs the copy."""

import pytest
from caudal.operators.sinks import merge_by_day


@pytest.fixture
def no_checkpoint(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("rows were checkpointed")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)


def test_the_first_rows_of_a_table_are_written_at_once(spark, tmp_path, no_checkpoint):
    rows = spark.createDataFrame([("a", "2026-02-01", 1), ("b", None, 2)], "id string, day string, n int")
    merge_by_day(rows, f"{tmp_path}/table", ["id"], "day")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/table").select("id", "n").collect()) == [("a", 1), ("b", 2)]
