import pytest

from tests.helpers import make_spark


@pytest.fixture(scope="session")
def spark():
    return make_spark()
