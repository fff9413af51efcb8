import datetime as dt

from rentwise.plans.sales import category_sales, product_sales
from rentwise.plans.ingest import SALES_SCHEMA


def _published_sample(spark):
    # the shape of the published eight-line sample: product, category, price and quantities
    d = dt.date(2024, 1, 1)
    rows = [
        (d, "Laptop", "Electronics", 5, 999.99),
        (d, "Laptop", "Electronics", 3, 999.99),
        (d, "Monitor", "Electronics", 10, 399.99),
        (d, "Desk", "Furniture", 3, 299.99),
        (d, "Desk", "Furniture", 5, 299.99),
        (d, "Chair", "Furniture", 8, 149.99),
        (d, "Keyboard", "Electronics", 15, 79.99),
        (d, "Mouse", "Electronics", 20, 29.99),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_product_sales_known_answer(spark):
    got = [tuple(r) for r in product_sales(_published_sample(spark)).collect()]
    assert got == [
        ("Laptop", 8, 7999.92),
        ("Monitor", 10, 3999.9),
        ("Desk", 8, 2399.92),
        ("Chair", 8, 1199.92),
        ("Keyboard", 15, 1199.85),
        ("Mouse", 20, 599.8),
    ]


def test_category_sales_known_answer(spark):
    got = [tuple(r) for r in category_sales(_published_sample(spark)).collect()]
    assert got == [("Electronics", 5, 53, 13799.47, 2759.89), ("Furniture", 3, 16, 3599.84, 1199.95)]
