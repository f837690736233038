import pytest

from tests import odd_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
