import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from carlot.session import build_session

    out = tempfile.mkdtemp(prefix="carlot-tests-", dir="/tmp")
    session = build_session(
        "local[4]", "carlot-tests", 4,
        spark__carlot__outputDir=out,
        spark__sql__warehouse__dir=out + "/warehouse",
        spark__ui__showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)
