import pytest

from tests import handmade
from tests.support import assert_scalable, sample_folder, start_session, written_plans


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Input folder with a few handwritten rows, mostly edge cases."""
    return handmade.build_edge_case_tables().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def mixed_folder(tmp_path_factory) -> str:
    """Input folder with the sample tables plus the handwritten edge-case rows."""
    return handmade.build_edge_case_tables().write(
        tmp_path_factory.mktemp("mixed"), sample_folder("sf0.01")
    )


@pytest.fixture
def scalable_writes():
    """Fail the test if any table it writes has a query plan that would not scale."""
    with written_plans() as plans:
        yield
    assert_scalable(*plans)
