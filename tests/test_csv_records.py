"""CSV files with line breaks inside fields and with damaged lines, against Python's own reader."""

import csv
import io
import random

import pytest

from shopcast.sources import files
from shopcast.sources.csv_records import csv_records


@pytest.fixture
def small_splits(spark):
    """File splits so small that records and fields run over several of them."""
    names = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_line_breaks_in_fields_over_many_splits(spark, small_splits, tmp_path):
    chance = random.Random(8)
    rows = [[str(i), "".join(chance.choices('ab",\n\r \\é', k=chance.choice([0, 3, 20, 400]))), "end"] for i in range(150)]
    text = io.StringIO()
    csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([["id", "text", "last"], *rows])
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(text.getvalue(), newline="")
    header, records = csv_records(spark, str(tmp_path), line_breaks=True)
    assert records.rdd.getNumPartitions() > 20
    assert header == ["id", "text", "last"]
    assert sorted(r.fields for r in records.collect()) == sorted(rows + rows)
    loaded = files.load_training_file(spark, str(tmp_path / "a.csv"), line_breaks=True)
    assert dict(loaded.dtypes) == {"id": "int", "text": "string", "last": "string"}
    assert {r.id: r.text for r in loaded.collect()} == {int(i): t or None for i, t, _ in rows}


def test_unclosed_quote_fails(spark, small_splits, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1,"x"\n2,"never closed\n' + "z\n" * 200)
    with pytest.raises(ValueError, match="never closed"):
        csv_records(spark, str(tmp_path / "a.csv"), line_breaks=True)
    with pytest.raises(FileNotFoundError):
        csv_records(spark, str(tmp_path / "missing.csv"))


def test_damaged_lines_are_set_aside(spark, small_splits, tmp_path):
    lines = ["Store,Date,Note", '1,2023-01-01,"a ""b"", c"', "2,2023-01-01", "", "x,2023-01-01,n", "3,2023-02-30,n", "4,NA,",
             '5,2023-01-01,n,"more"', "Store,Date,Note", '6,2023-01-01,n\r'] + ["7,2023-01-02,n"] * 40
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", newline="")
    schema = spark.createDataFrame([], "Store int, Date date, Note string").schema
    good, rejected = files.load_good_rows(spark, str(tmp_path / "a.csv"), schema, str(tmp_path / "out"))
    assert good.schema.simpleString() == schema.simpleString()
    assert sorted(r.Store for r in good.collect()) == [1, 4, 6] + [7] * 40
    assert {r.Note for r in good.collect()} == {'a "b", c', None, "n"}
    assert sorted(map(tuple, rejected.collect())) == sorted([
        ("fields", lines[2]), ("value", lines[4]), ("value", lines[5]), ("fields", lines[7]), ("value", lines[8])])


def test_file_without_damage_has_no_rejected_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Store\n")
    schema = spark.createDataFrame([], "Store int").schema
    good, rejected = files.load_good_rows(spark, str(tmp_path / "a.csv"), schema, str(tmp_path / "out"))
    assert good.count() == rejected.count() == 0


def test_strict_loading_fails_on_a_damaged_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Store,Note\n1,"a\nb"\n2\n')
    with pytest.raises(Exception, match="has not 2 fields"):
        files.load_training_file(spark, str(tmp_path / "a.csv"), line_breaks=True).collect()
