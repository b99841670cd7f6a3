import pytest

from tests.support.data import (
    TIGHT_LIMITS,
    ReferenceDataset,
    override_limits,
    build_local_session,
    get_sample_dir,
)
from tests.support.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.rows")


def pytest_addoption(parser):
    parser.addoption(
        "--tight",
        action="store_true",
        help="also run every plan on the odd tables under tiny limits",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        tight_params = (
            ["tight"] if metafunc.config.getoption("--tight", default=False) else []
        )
        metafunc.parametrize("data", ["sample", "odd", *tight_params], indirect=True)


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(scope="session")
def sample_data():
    return ReferenceDataset(get_sample_dir())


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return ReferenceDataset(data_dir)


@pytest.fixture
def data(request, spark):
    """Yield the sample dataset, the edge-case dataset, or the edge-case dataset under ``TIGHT_LIMITS``."""
    with override_limits(spark, **(TIGHT_LIMITS if request.param == "tight" else {})):
        yield request.getfixturevalue(
            "sample_data" if request.param == "sample" else "odd_data"
        )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
