import itertools

import numpy as np
import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_drift_matches_sql(spark, data_dir, folder):
    from conftest import assert_matches_sql
    from sparkwright.plans import pages

    root = f"{data_dir}/{folder}"
    assert_matches_sql(pages.page_feature_drift(spark, root), pages.PAGE_FEATURE_DRIFT_SQL, root)
