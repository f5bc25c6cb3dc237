"""Test that a full overwrite replaces only the previous version of the same table."""

import pytest

from candlemill.sources.tables import write_table
from tests.support import put_file


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_rerun_overwrites_entire_table(spark, tmp_path, partition_by):
    df = spark.range(3).selectExpr("string(id) AS part", "id")
    write_table(df, str(tmp_path), partition_by)
    assert write_table(df.filter("id = 1"), str(tmp_path), partition_by).collect() == [
        ("1", 1)
    ]


@pytest.mark.parametrize(
    "foreign", ["out", "out/notes.txt", "out/part=1/part-00000.parquet"]
)
def test_unrelated_files_are_never_overwritten(spark, tmp_path, foreign):
    put_file(tmp_path / foreign, "not ours")
    with pytest.raises(FileExistsError):
        write_table(
            spark.range(1).selectExpr("id", "id AS part"), f"{tmp_path}/out", ["part"]
        )
    assert (tmp_path / foreign).read_text() == "not ours"
