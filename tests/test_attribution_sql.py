"""Attribution jobs against independent DuckDB SQL over the same tables."""

import pytest

from cloudspend.plans import attribution
from cloudspend.plans.sql import sql_text

from conftest import assert_matches_sql

NAMES = ["export_freshness", "audit_arrivals"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, duck, name):
    assert_matches_sql(getattr(attribution, name)(spark, sf), duck, sql_text(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    # NULL principals and projects, repeated audit entries, repeated ownership rows.
    assert_matches_sql(getattr(attribution, name)(spark, odd), duck_odd, sql_text(name))
