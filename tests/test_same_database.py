"""Two spellings of one database table are recognized before a copy would empty it."""

from __future__ import annotations

import pytest

from shopmarts.plans.lifecycle import run_masked_shop_copy
from shopmarts.plans.loads import replicate_table, replicate_tables
from shopmarts.sources.store import jdbc_store, same_table

PG = "jdbc:postgresql://db:5432/shop"
SAME = [
    (jdbc_store(PG, schema="public"), jdbc_store("jdbc:postgresql://db/shop")),
    (jdbc_store(PG, schema='"public"'), jdbc_store("jdbc:postgresql://DB/shop?ssl=true&user=x")),
    (jdbc_store(PG + "?currentSchema=sales"), jdbc_store(PG, schema="sales")),
    (jdbc_store("jdbc:postgresql://db,standby:5433/shop"), jdbc_store("jdbc:postgresql://standby:5433/shop")),
    (jdbc_store("jdbc:postgresql:shop"), jdbc_store("jdbc:postgresql://localhost/shop")),
    (jdbc_store("jdbc:postgresql:///shop"), jdbc_store("jdbc:postgresql://127.0.0.1:5432/shop/")),
    (jdbc_store("jdbc:mysql://db/shop"), jdbc_store("jdbc:mysql://db:3306/", schema="`shop`")),
    (jdbc_store("jdbc:mysql://db/shop"), jdbc_store("jdbc:mariadb://db:3306/shop")),
    (jdbc_store("jdbc:sqlserver://db;databaseName=shop"), jdbc_store("jdbc:sqlserver://db:1433;database=shop;encrypt=true", schema="dbo")),
    (jdbc_store("jdbc:h2:mem:shop"), jdbc_store("jdbc:h2:mem:shop;MODE=MySQL")),
]
DIFFERENT = [
    (jdbc_store(PG), jdbc_store("jdbc:postgresql://db:5433/shop")),
    (jdbc_store(PG), jdbc_store("jdbc:postgresql://db/mart")),
    (jdbc_store(PG), jdbc_store(PG, schema="mart")),
    (jdbc_store(PG), jdbc_store("jdbc:postgresql://other/shop")),
    (jdbc_store("jdbc:mysql://db/shop"), jdbc_store("jdbc:mysql://db/shop", schema="mart")),
    (jdbc_store(PG), jdbc_store("jdbc:mysql://db:5432/shop")),
]


@pytest.mark.parametrize("a,b", SAME)
def test_one_table_in_two_spellings(a, b):
    assert same_table(a, b, "Orders") and same_table(b, a, "Orders")


@pytest.mark.parametrize("a,b", DIFFERENT)
def test_different_tables(a, b):
    assert not same_table(a, b, "Orders")


def test_a_table_may_name_its_schema():
    assert same_table(jdbc_store(PG), jdbc_store("jdbc:postgresql://db/shop", schema="public"), 'public."Orders"')


def test_jobs_refuse_their_own_source(spark):
    source, target = SAME[0]
    for job in (lambda: replicate_table(spark, source, target, "Orders"), lambda: replicate_tables(spark, source, target, ["Orders"]), lambda: run_masked_shop_copy(spark, source, target)):
        with pytest.raises(ValueError, match="same table"):
            job()
