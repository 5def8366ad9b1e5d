from __future__ import annotations

from contextlib import nullcontext
from functools import partial

import pytest

from tests.examples import make_in_memory_exports, make_clean_tables
from tests.support import force_large_input_plans, start_session
from vetferry import Migration, TargetStore
from vetferry.runtime.session import local_frame


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def large(spark):
    with force_large_input_plans(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test twice: once with broadcasts, and once with shuffles and hot-key splitting."""
    with force_large_input_plans(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture
def tidy(spark):
    """Return a factory that builds a Migration from the clean exports, with optional table overrides."""
    return lambda **overrides: Migration(
        make_in_memory_exports(spark, make_clean_tables(**overrides))
    )


@pytest.fixture
def store(spark, tmp_path):
    return TargetStore(spark, str(tmp_path / "store"))
