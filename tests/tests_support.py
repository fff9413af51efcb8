"""Brute-force checks shared by several test modules."""

from __future__ import annotations

from rentwise.operators import chain


def chain_variants_equal(src) -> bool:
    args = (src.payment, src.rental, src.inventory, src.film, src.film_category, src.category)
    a = chain.payment_category_rows(*args)
    b = chain.payment_category_rows_dimension_first(*args)
    c = chain.payment_category_rows_broadcast(*args)
    n = a.count()
    return n == b.count() == c.count() and a.exceptAll(b).count() == 0 and a.exceptAll(c).count() == 0
