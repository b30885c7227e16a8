"""Test stored tables and delivery ingestion across interruptions and reruns. All input lines are synthetic."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from starcast.errors import IncompleteOutputError
from starcast.jobs import prediction
from starcast.jobs.stores import BusinessStore, UserStore
from starcast.jobs.validation import validate_delivery
from starcast.plans.common import AS_OF
from starcast.session import create_local_df
from starcast.sources import keyed_table, storage
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.tables import TABLE_SCHEMAS, StoredTables
from tests import samples
from tests.helpers import assert_rows_equal, collect_plan_metric
from tests.samples import business_line, checkin_line, photo_line, user_line


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def delivery(spark, lines_by_file):
    return create_local_df(
        spark, samples.delivery(lines_by_file), TABLE_SCHEMAS["input_lines"]
    )


@contextmanager
def stopping_before_commit(monkeypatch, table_name):
    original_write_text = storage.write_text

    def write_or_raise(spark, path, text):
        if f"/{table_name}/" in path:
            raise InterruptedError
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", write_or_raise)
        yield


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), max_deltas=2)
    changes = [
        [("a", 0), ("a", 0), ("b", 0), ("z", 0)],
        [("a", 1), ("c", 1)],
        [],
        [("c", 3), ("c", 4)],
        [("b", 5)],
    ]
    expected = []
    for index, rows in enumerate(changes):
        previous_rows, expected = (
            expected,
            [row for row in expected if row[0] not in dict(rows)] + rows,
        )
        table.upsert(make_key_value_df(spark, *rows), f"change-{index}")
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(table.written_by(f"change-{index}"), rows)
        if index:
            assert_rows_equal(table.read(before=f"change-{index}"), previous_rows)
    assert len(list(tmp_path.glob("*.full.*"))) == 2
    table.upsert(make_key_value_df(spark, ("a", 9)), "change-1")
    assert_rows_equal(
        table.read(matching=make_key_value_df(spark, ("a", 0), ("a", 0))), [("a", 1)]
    )


def test_small_upserts_and_lookups_avoid_full_rewrite_and_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SMALL_VERSION_BYTES", 10_000)
    table = KeyedTable(spark, f"{tmp_path}/table", ("key",), max_deltas=2)
    table.upsert(
        spark.range(0, 400_000, 1, 1).selectExpr("string(id) AS key", "0 AS value"),
        "all",
    )
    for index in range(1, 6):
        table.upsert(
            make_key_value_df(spark, ("7", index), (f"new-{index}", index)),
            f"change-{index}",
        )
    matched_df = table.read(matching=make_key_value_df(spark, ("7", 0)))
    assert_rows_equal(matched_df, [("7", 5)])
    assert (
        sum(collect_plan_metric(matched_df, "Scan parquet", "numOutputRows")) <= 41_000
    )
    assert len(list(tmp_path.glob("table/*.full.*"))) == 1

    expirable = [Path(path).name for path in table.expirable()]
    assert [name.rsplit(".", 1)[1] for name in expirable] == ["change-1", "change-2"]
    shutil.copytree(tmp_path / "table", tmp_path / "rest", ignore=lambda *_: expirable)
    vacuumed = KeyedTable(spark, f"{tmp_path}/rest", ("key",))
    assert_rows_equal(
        vacuumed.read().filter("value > 0"),
        [("7", 5), *((f"new-{i}", i) for i in range(1, 6))],
    )
    assert (vacuumed.read().count(), vacuumed.read(before="change-5").count()) == (
        400_005,
        400_004,
    )


def test_upsert_without_keys_is_append_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), max_deltas=1)
    for index in (0, 1, 2, 2, 3):
        table.upsert(make_key_value_df(spark, ("a", index)), f"change-{index}")
    assert_rows_equal(table.read(), [("a", index) for index in range(4)])


def test_uncommitted_upsert_is_not_visible(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, f"{tmp_path}/table", ("key",))
    with stopping_before_commit(monkeypatch, "table"):
        table.upsert(make_key_value_df(spark, ("a", 1)), "first")
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.upsert(make_key_value_df(spark, ("a", 1)), "first")
    with stopping_before_commit(monkeypatch, "table"):
        table.upsert(make_key_value_df(spark, ("a", 2)), "second")
    assert_rows_equal(table.read(), [("a", 1)])
    with pytest.raises(ValueError):
        table.upsert(make_key_value_df(spark), "../elsewhere")


def test_user_merge_keeps_last_valid_record(spark, tiny, tmp_path):
    store = UserStore(spark, str(tmp_path), AS_OF)
    store.load(StoredTables(spark, tiny).users)
    lines = [
        user_line("u1", fans=7),
        user_line("u1", fans=8),
        user_line("u1", fans="many"),
        user_line("u9"),
        "{",
    ]
    expected = [
        ("u1", 8, "replaced"),
        ("u2", 0, "kept"),
        ("u3", 2, "kept"),
        ("u9", 1, "inserted"),
    ]
    for _ in range(2):
        store.merge(delivery(spark, {"user.json": lines}), "monday")
        assert_rows_equal(
            store.read_with_origin("monday").select(
                "user_id", "num_fans_user", "origin"
            ),
            expected,
        )
    with pytest.raises(ValueError, match="account ages"):
        UserStore(spark, str(tmp_path), AS_OF.replace(year=2020))


def test_interrupted_business_merge_is_idempotent_on_retry(
    spark, tiny, tmp_path, monkeypatch
):
    inputs = StoredTables(spark, tiny)
    store = BusinessStore(spark, str(tmp_path))
    store.load(inputs.businesses, inputs.checkins, inputs.photos)
    initial_rows = store.read().collect()
    lines = {
        "business.json": [business_line("b9")],
        "checkin.json": [checkin_line("b1", {"a": 1}), checkin_line("b1", {"a": 2})],
        "photo.json": [photo_line("b1"), photo_line("b2"), photo_line("b2")],
    }
    for table_name in ("checkins", "profile"):
        with stopping_before_commit(monkeypatch, table_name):
            store.merge(delivery(spark, lines), "monday")
        assert_rows_equal(store.read(), initial_rows)
    store.merge(delivery(spark, lines), "monday")
    expected = [
        ("b1", 2, 3),
        ("b2", 0, 2),
        ("b3", 0, 0),
        ("b4", 0, 1),
        ("b5", 0, 0),
        ("b6", 0, 0),
        ("b9", 4, 1),
    ]
    assert_rows_equal(
        store.read().select("business_id", "num_checkin", "num_photos"), expected
    )


def test_validation_quarantines_bad_lines_and_reports_counts(spark, tmp_path):
    lines = {
        "train.csv": ["user_id,business_id", "u,b,4", " u,b", "u,b,x"],
        "photo.json": ["", ""],
        "other.txt": ["x"],
    }
    result = validate_delivery(delivery(spark, lines), str(tmp_path))
    bad_rows = [
        (2, "train.csv", " u,b", "malformed"),
        (3, "train.csv", "u,b,x", "bad_field"),
    ]
    bad_rows += [(line_id, "photo.json", "", "malformed") for line_id in (4, 5)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), bad_rows)
    assert_rows_equal(
        result.rejected, [(0, "train.csv", "user_id,business_id", "header"), *bad_rows]
    )
    missing_file_counts = [
        (name, 0, 0, 0)
        for name in ("pairs.csv", "user.json", "business.json", "checkin.json")
    ]
    assert_rows_equal(
        result.counts,
        [("train.csv", 1, 1, 2), ("photo.json", 0, 0, 2), *missing_file_counts],
    )
    assert "train.csv: 1 good, 1 header, 2 bad" in (tmp_path / "report.txt").read_text()

    second_result = validate_delivery(
        delivery(spark, {"photo.json": ["{}"]}), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(second_result.quarantine),
        [(0, "photo.json", "{}", "bad_field")],
    )
    assert (
        (tmp_path / "report.txt")
        .read_text()
        .endswith("0 good, 0 header, 1 bad\nbad lines: quarantine-2\n")
    )
