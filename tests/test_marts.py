import pytest

from basketlens.jobs import marts as jobs
from basketlens.jobs import marts_sql as sql
from oracle import assert_same_rows


@pytest.mark.parametrize("name", ["revenue_per_day", "top_products", "top_products_limit_2",
                                  "customer_segmentation"])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_mart_matches_reference_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, getattr(sql, name.upper() + "_SQL"))
