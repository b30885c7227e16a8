"""Test reading and writing prediction files. All file contents are synthetic."""

from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from starcast.errors import IncompleteOutputError
from starcast.session import create_local_df
from starcast.sources.predictions import read_predictions, write_predictions
from tests.helpers import assert_rows_equal, write_lines

HEADER = "user_id, business_id, prediction\n"


def predictions(spark, rows):
    return create_local_df(
        spark, rows, "user_id string, business_id string, prediction double"
    )


ids = st.text(
    st.characters(codec="utf-8", exclude_characters=",\r\n")
    | st.sampled_from(" \"\\#\t\0'"),
    max_size=5,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(ids, ids, st.floats(allow_nan=False, allow_infinity=False)),
        min_size=40,
        max_size=80,
    )
)
@example(rows=[('"u"', '"', 1 / 3), ("", "", 1e-9), ("#u", " b ", -2.0)])
@example(rows=[("a\\", '\\"', 5.0), ("\0", "business_id", 0.0)])
def test_predictions_are_written_verbatim_and_round_trip(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("out")
    write_predictions(predictions(spark, rows).repartition(3), str(path))
    records = []
    for part_file in path.glob("*.csv"):
        text = part_file.read_bytes().decode()
        assert text.startswith(HEADER) and text.endswith("\n")
        records += [line.split(",") for line in text.split("\n")[1:-1]]
    assert sorted(
        (user, business, float(stars)) for user, business, stars in records
    ) == sorted(rows)
    assert sorted(read_predictions(spark, str(path)).collect()) == sorted(rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_overwrites_existing_output_even_with_no_rows(spark, tmp_path, single_file):
    path = tmp_path / "out"
    for rows in ([("u", "b", 1.0)] * 9, [("v", "c", 2.5)], []):
        write_predictions(predictions(spark, rows), str(path), single_file)
        assert_rows_equal(read_predictions(spark, str(path)), rows)
    part_files = [path] if single_file else list(path.glob("*.csv"))
    assert [part_file.read_text() for part_file in part_files] == [HEADER]
    assert [
        entry.name for entry in tmp_path.iterdir() if not entry.name.startswith(".")
    ] == ["out"]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = Path(write_lines(tmp_path / "train.csv", ["u,b,4"]))
    with pytest.raises(FileExistsError):
        write_predictions(predictions(spark, []), str(tmp_path))
    with pytest.raises(IsADirectoryError):
        write_predictions(predictions(spark, []), str(tmp_path), single_file=True)
    assert unrelated_file.exists()


def test_reading_incomplete_output_raises(spark, tmp_path):
    write_lines(tmp_path / "part-0.csv", [HEADER + "u,b,4.0"])
    with pytest.raises(IncompleteOutputError):
        read_predictions(spark, str(tmp_path))
