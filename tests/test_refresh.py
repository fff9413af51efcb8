"""The refreshed database copy against SQL, its laws, and tables without changes."""

import datetime as dt

import pytest
from compare import assert_same_rows

from rentwise.plans import refresh
from rentwise.session import work_path
from rentwise.sources.versioned import committed_tables, newest_commit


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refresh_matches_sql(spark, request, folder):
    base, con = request.getfixturevalue(f"{folder}_dir"), request.getfixturevalue(f"duck_{folder}")
    assert_same_rows(refresh.run_schema_refresh_import(spark, base), con, refresh.SCHEMA_REFRESH_IMPORT_SQL)


def test_unchanged_tables_keep_their_files_and_a_second_run_changes_nothing(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    # made-up rows: key 1 changes twice and its older change comes last, key 3 is new, key 4 is too late
    rows = [(1, "a", day(1)), (2, "b", day(1)), (1, "new", day(7)), (1, "old", day(6)), (3, "c", day(6)), (3, "c", day(6)), (4, "d", day(9))]
    busy = spark.createDataFrame(rows, "id long, name string, last_update timestamp")
    sources, target = {"busy": busy, "quiet": busy.where("id = 2"), "empty": busy.where("id > 99")}, work_path(spark, "copy")
    refresh.start_copy(sources, target, day(5))
    paths = newest_commit(spark, target)["paths"]
    report = {row[0]: tuple(row)[1:] for row in refresh.refresh_copy(sources, target, day(8)).collect()}
    assert report == {"busy": (4, 1, 1, 3), "quiet": (0, 0, 0, 1), "empty": (0, 0, 0, 0)}
    after = newest_commit(spark, target)
    assert after["paths"]["quiet"] == paths["quiet"] and after["paths"]["busy"] != paths["busy"]
    stored = lambda: sorted((row.id, row.name) for row in committed_tables(spark, target)["busy"].collect())
    assert stored() == [(1, "new"), (2, "b"), (3, "c")]
    assert [row[1:4] for row in refresh.refresh_copy(sources, target, day(8)).collect()] == [(0, 0, 0)] * 3
    assert stored() == [(1, "new"), (2, "b"), (3, "c")]
