"""Doctor history stored in parts: which parts a refresh rewrites, and what they hold afterwards."""

import datetime as dt
import tempfile

from starforge.plans import warehouse as W
from starforge.plans.schema import HISTORY_TABLES, WAREHOUSE
from starforge.sources.history import History

AS_OF = dt.datetime(2025, 3, 15, 12)
STAGED = "src_ord bigint, fullname string, specialty string, phone string, email string"


def _history(spark):
    return History(spark, f"{tempfile.mkdtemp(prefix='history-')}/doctors", WAREHOUSE["dim_doctor"], *HISTORY_TABLES["dim_doctor"])


def _merge(spark, history, run, before, rows):
    staged = spark.createDataFrame(rows, STAGED)
    changed = W.changed_history(history, before, staged, AS_OF, history.last_key(before), run)
    return history.write(run, before, changed)


def _rows(df):
    return sorted((r.src_ord, r.fullname, r.specialty, r.phone, r.email, r.iscurrent, r.created_run) for r in df.collect())


def _parts(history, run):
    return {part for part, (writer, _) in history.places(run).items() if writer == run}


def test_ten_changed_doctors_rewrite_at_most_ten_parts(spark):
    history = _history(spark)
    first = [(i, f"Dr {i}", "Cardiology", str(i), "e") for i in range(500)]
    assert _merge(spark, history, "1", None, first) == 500
    assert len(_parts(history, "1")) == history.parts
    second = [(1000 + i, name, s, "new" if i < 10 else phone, e) for i, name, s, phone, e in first]
    assert _merge(spark, history, "2", "1", second) == 510
    assert 1 <= len(_parts(history, "2")) <= 10
    after = history.read("2")
    whole = W.merge_doctors(history.read("1"), spark.createDataFrame(second, STAGED), AS_OF, 500, "2")
    assert _rows(after) == _rows(whole) and after.select("doctor_id").distinct().count() == 510
    assert history.read("1").count() == 500


def test_run_without_changes_writes_no_part(spark):
    history = _history(spark)
    rows = [(1, "A", "Cardiology", "1", "e"), (2, "B", "Neurology", "1", "e")]
    _merge(spark, history, "1", None, rows)
    assert _merge(spark, history, "2", "1", [(7, "A", "Cardiology", "1", "e")]) == 2
    assert not _parts(history, "2") and _rows(history.read("2")) == _rows(history.read("1"))
    assert _merge(spark, history, "3", "2", []) == 2 and history.last_run() == "3"


def test_null_specialty_and_several_current_versions_count_as_changes(spark):
    history = _history(spark)
    _merge(spark, history, "1", None, [(1, "A", None, "1", "e"), (2, "A", "Cardiology", "1", "e"), (3, "B", None, "1", "e")])
    again = [(4, "A", "Cardiology", "1", "e"), (5, "B", None, "1", "e")]
    _merge(spark, history, "2", "1", again)
    whole = W.merge_doctors(history.read("1"), spark.createDataFrame(again, STAGED), AS_OF, 3, "2")
    assert _rows(history.read("2")) == _rows(whole) and len(_rows(whole)) == 4


def test_history_without_rows(spark):
    history = _history(spark)
    assert history.last_run() is None and history.read(None).count() == 0
    assert _merge(spark, history, "1", None, []) == 0 and history.read("1").count() == 0
