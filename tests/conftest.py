from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_PLAN_CONF, RAW_DOCUMENTS, local_session, settings


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test twice: with broadcast plans for small inputs, and with shuffle plans for inputs too large to broadcast."""
    with settings(spark, LARGE_PLAN_CONF if request.param == "shuffled" else {}):
        yield request.param


@pytest.fixture
def large_plans(spark):
    with settings(spark, LARGE_PLAN_CONF):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory containing a few handwritten edge-case rows for every table."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def raw_folder(tmp_path) -> Path:
    """Return a directory of ``RAW_DOCUMENTS`` and non-document files. Each file contains its own name or is empty."""
    directory = tmp_path / "drop box"
    non_document_files = [
        "B.PDF",
        "_e.pdf",
        ".f.pdf",
        "n.gz",
        "sub.pdf/g.pdf",
        "year=2024/h.pdf",
        "year=2024/i:j.pdf",
    ]
    for name in RAW_DOCUMENTS + non_document_files:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(name)
    (directory / "z.pdf").touch()
    return directory
