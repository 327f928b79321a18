"""Test queries against their SQL specifications, using sample data mixed with edge cases."""

import pytest

from pitchlake.catalog import PACKAGES, get_package_queries
from pitchlake.specifications import has_specification, load_specification
from tests.support import assert_matches_sql, assert_scalable, physical_plan

QUERIES_WITH_SPECS = {
    f"{package}/{name}": query
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
    if has_specification(f"{package}/{name}")
}


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_specification(spark, mixed_folder, scalable_writes, name):
    result_df = QUERIES_WITH_SPECS[name](spark, mixed_folder)
    assert_scalable(physical_plan(result_df))
    assert_matches_sql(result_df, mixed_folder, load_specification(name))
