import pytest

from rosterflow.plans import lineage
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lineage_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(lineage.export_lineage(spark, data_dir), data_dir, lineage.EXPORT_LINEAGE_SQL)
