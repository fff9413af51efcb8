"""Constrained loads and erasure against SQL and on small made-up tables."""

import pytest
from compare import assert_same_rows

from rentwise.plans import constraints as ct
from rentwise.session import work_path
from rentwise.sources.tables import TableSource
from rentwise.sources.versioned import commit_tables, committed_tables, newest_commit


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_load_matches_sql(spark, request, folder):
    base, con = request.getfixturevalue(f"{folder}_dir"), request.getfixturevalue(f"duck_{folder}")
    assert_same_rows(ct.run_constrained_rental_load(spark, base), con, ct.CONSTRAINED_RENTAL_LOAD_SQL)


def test_loaded_rows_load_again_without_rejects(spark, mid_dir):
    src, target = TableSource(spark, mid_dir), work_path(spark, "load")
    every = ct.load_rentals(src, target)
    loaded, rejected = ct.loaded_rows(spark, target), ct.quarantined_rows(spark, target)
    assert loaded.columns == src.rental.columns and rejected.where("rejected_for IS NULL").count() == 0
    assert loaded.count() + rejected.count() == every.count() and rejected.count() > 0
    assert ct.load_rentals(src, work_path(spark, "load"), loaded).where("rejected_for IS NOT NULL").count() == 0


def test_rules_on_nulls_ties_and_several_breaches(spark):
    # made-up rows: (id, day, place, shop); place 9 and shop 9 don't exist
    rows = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 9, 9), (5, None, 1, 1), (6, None, 1, 1), (7, 2, None, 1), (0, 1, 9, 1)]
    frame = spark.createDataFrame(rows, "id long, day int, place int, shop int")
    parent = lambda name: ct.Reference(name, name, spark.createDataFrame([(1,), (2,)], f"{name} int"))
    found = ct.constrained_load(frame, "id", [parent("place"), parent("shop")], ["day", "place"], work_path(spark, "load"))
    expected = {0: "place", 1: None, 2: "duplicate", 3: "duplicate", 4: "place,shop", 5: None, 6: None, 7: None}
    assert {row.id: row.rejected_for for row in found.collect()} == expected


def test_erasure_reaches_all_tables_once(spark):
    # made-up customers 1 to 4; 2 and 3 ask, and customer 1 paid for a rental of customer 2
    renter = spark.createDataFrame([(i, f"n{i}") for i in range(1, 5)], "customer_id long, name string")
    rental = spark.createDataFrame([(10, 1, 0), (20, 2, 0), (20, 2, 1), (30, 1, 0), (30, 3, 1)], "rental_id long, customer_id long, last_update int")
    rows = [(100, 1, 10, 0), (101, 1, 20, 0), (102, 2, 20, 0), (103, 2, None, 0), (103, 2, None, 0), (104, 4, None, 0), (105, 1, 30, 0), (106, 1, 99, 0)]
    payment = spark.createDataFrame(rows, "payment_id long, customer_id long, rental_id long, last_update int")
    root = work_path(spark, "erasure")
    commit_tables(spark, root, {"renter": renter, "rental": rental, "payment": payment})
    requests = spark.createDataFrame([(2,), (3,), (3,), (77,), (None,)], "customer_id long")
    assert sorted(map(tuple, ct.erase_customers(spark, root, requests).collect())) == [(2, 2, 3), (3, 1, 0)]
    after = {name: sorted(map(tuple, table.collect()), key=str) for name, table in committed_tables(spark, root).items()}
    assert after["renter"] == [(1, "n1"), (4, "n4")] and after["rental"] == [(10, 1, 0), (30, 1, 0)]
    assert after["payment"] == [(100, 1, 10, 0), (101, 1, None, 0), (104, 4, None, 0), (105, 1, 30, 0), (106, 1, 99, 0)]
    assert ct.erase_customers(spark, root, requests).count() == 0
    again = {name: sorted(map(tuple, table.collect()), key=str) for name, table in committed_tables(spark, root).items()}
    assert {**again, "erasure_receipt": None} == {**after, "erasure_receipt": None}


def test_a_change_that_stops_half_way_changes_nothing(spark):
    root, number = work_path(spark, "tables"), lambda x: spark.createDataFrame([(x,)], "x int")
    commit_tables(spark, root, {"a": number(1), "b": number(1)})
    broken = number(2).selectExpr("raise_error('stopped')")
    with pytest.raises(Exception, match="stopped"):
        commit_tables(spark, root, {"a": number(2), "b": broken})
    assert newest_commit(spark, root)["version"] == 0
    assert [t.first()[0] for t in committed_tables(spark, root).values()] == [1, 1]
    commit_tables(spark, root, {"a": number(3)})
    assert [t.first()[0] for t in committed_tables(spark, root).values()] == [3, 1]
