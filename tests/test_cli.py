"""The command line runs the location-to-location jobs."""

from __future__ import annotations

from conftest import make_lines, read_parts_in_order, write_table
from recordflow.__main__ import main
from recordflow.operators import cells as C


def test_word_count_files_from_the_command_line(spark, tmp_path, capsys):
    src = tmp_path / "text"
    make_lines(spark, ["b a", "a  "]).select("line").write.text(str(src))
    out = tmp_path / "counts"
    assert main(["word-count-files", str(src), str(out)]) == 0
    assert read_parts_in_order(out) == ["a\t2", "b\t1"]
    assert "word-count-files: 2 rows" in capsys.readouterr().out


def test_copy_columns_from_the_command_line(spark, tmp_path):
    source = write_table(spark.createDataFrame([("k1", "basicinfo", "name", 2, "Ann")], C.CELL_SCHEMA), tmp_path, "src")
    target = write_table(spark.createDataFrame([("k1", "basicinfo", "name", 1, "Old")], C.CELL_SCHEMA), tmp_path, "dst")
    out = tmp_path / "merged"
    assert main(["copy-columns", source, target, str(out), "--column", "basicinfo:name"]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(str(out)).collect())
    assert rows == [("k1", "basicinfo", "name", 1, "Old"), ("k1", "basicinfo", "name", 2, "Ann")]
