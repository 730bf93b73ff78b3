import csv
import os
import random
import tempfile

import pytest

from starforge.sources.csv import read_csv, write_csv
from starforge.sources.specs import ColumnSpec as C
from starforge.sources.specs import TableSpec

SPEC = TableSpec("t", (C("id", "bigint", required=True), C("name", "string", 5), C("born", "date"),
                       C("note", "string")), serial="id")


def _file(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_multiline_quotes_backslash_null_and_empty(spark):
    path = _file('name,born,note\n"a\nb",2000-01-02,"say ""hi"", \\ ok"\n,,""\n"x, y",,\n')
    rows = read_csv(spark, path, SPEC).orderBy("src_line").collect()
    assert [tuple(r) for r in rows] == [
        (1, "a\nb", __import__("datetime").date(2000, 1, 2), 'say "hi", \\ ok'),
        (2, None, None, ""),
        (3, "x, y", None, None),
    ]


def test_trailing_spaces_beyond_limit_are_cut(spark):
    path = _file('name,born,note\n"abcde   ",,\n')
    assert read_csv(spark, path, SPEC).first()["name"] == "abcde"


@pytest.mark.parametrize("body", ["abcdef,,\n", "a,2000-13-45,\n", "a,,,extra\n"])
def test_bad_value_fails_the_whole_read(spark, body):
    path = _file("name,born,note\nok,,\n" + body)
    with pytest.raises(Exception):
        read_csv(spark, path, SPEC).collect()


def test_write_then_read_round_trip(spark):
    # Made-up rows with the awkward cases: newline, quotes, commas, spaces, NULL and empty.
    df = spark.createDataFrame(
        [(1, " a ", None, 'x "q"\ny'), (2, "", None, ","), (3, None, None, ""), (4, "\u0001", None, "\u0000")],
        "id bigint, name string, born date, note string",
    )
    out = tempfile.mkdtemp(prefix="csvout-") + "/t.csv"
    write_csv(df, out, order_by=["id"], columns=["name", "born", "note"])
    back = read_csv(spark, out, SPEC).orderBy("src_line").collect()
    assert [(r.name, r.born, r.note) for r in back] == [(" a ", None, 'x "q"\ny'), ("", None, ","), (None, None, ""),
                                                        ("\u0001", None, "\u0000")]


@pytest.fixture
def small_splits(spark):
    """Files are cut into byte ranges of this size, so that most fields cross one."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.set("spark.sql.files.openCostInBytes", cost)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_are_found_from_any_byte_range(spark, small_splits, ending):
    rng = random.Random(4)
    # Made-up notes with line breaks and quotes in all places.
    notes = ["".join(rng.choices(['"', "\n", "\r\n", ",", "a", "é", " "], k=rng.choice([1, 9, 60, 400]))) for _ in range(120)]
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, part in (("1.csv", notes[:70]), ("2.csv", notes[70:])):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=ending)
            writer.writerows([["name", "born", "note\nof\nthree lines"], *[[str(len(n)), "2001-02-03", n] for n in part]])
            f.write(ending)
    rows = read_csv(spark, folder, SPEC).orderBy("src_line").collect()
    assert [(r.src_line, r.name, r.note) for r in rows] == [(i, str(len(n)), n) for i, n in enumerate(notes, 1)]


def test_a_file_that_ends_inside_a_field_fails(spark):
    with pytest.raises(Exception, match="ends inside a quoted field"):
        read_csv(spark, _file('name,born,note\nok,,\n"open,,\nb,,\n'), SPEC).collect()


def test_one_file_from_parallel_parts(spark):
    folder = tempfile.mkdtemp(prefix="csvout-")
    rows = spark.range(3000).selectExpr("id", "cast(id % 7 as string) name", "cast(null as date) born", "concat(id, ' \n') note")
    for _ in range(2):  # the second write replaces the first
        write_csv(rows.repartition(9), f"{folder}/t.csv", order_by=["id"], columns=["name", "born", "note"])
        assert os.listdir(folder) == ["t.csv"]
    with open(f"{folder}/t.csv", newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["name", "born", "note"], *[[str(i % 7), "", f"{i} \n"] for i in range(3000)]]
    write_csv(rows.limit(0), f"{folder}/none.csv")
    assert read_csv(spark, f"{folder}/none.csv", SPEC).collect() == []


def test_awkward_texts_survive(spark):
    texts = ["x\r", "\r", "a\rb", "\\", '\\"', '"', 'x"', "  ", "\t", "a\\", "#x", " x", "\x0b", "\x85", "\n\n", "é\r\n"]
    pairs = [(a, b) for a in texts for b in texts]
    spec = TableSpec("t", (C("id", "bigint", required=True), C("name", "string"), C("note", "string")), serial="id")
    path = tempfile.mkdtemp(prefix="csvout-") + "/t.csv"
    write_csv(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id long, name string, note string"), path, ["id"], ["name", "note"])
    assert [(r.name, r.note) for r in read_csv(spark, path, spec).orderBy("src_line").collect()] == pairs
