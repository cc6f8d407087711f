"""Jobs compared with their reference SQL (DuckDB) over the small tables."""

import os

import pytest

from compare import assert_same_rows
from curbside.plans import reference_sql as R
from curbside.plans import reports as RP


def test_zone_counts_match_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same_rows(RP.zones_from_wkt(spark, root).drop("shape"), root, R.ZONES_FROM_WKT_COUNTS_SQL)
