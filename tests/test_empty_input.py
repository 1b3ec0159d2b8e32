"""Every query handles empty input tables."""

import pytest

from fleetcensus.plans import discover_queries
from tests.support import write_tables


@pytest.fixture(scope="module")
def results(run_selected, tmp_path_factory):
    return run_selected(
        test_no_rows_in_no_rows_out, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", discover_queries())
def test_no_rows_in_no_rows_out(results, name):
    assert results[name].result().num_rows == 0
