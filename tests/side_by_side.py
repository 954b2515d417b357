"""A pytest plugin that runs each module's tests concurrently in a thread pool.

Query planning dominates Spark job time on tiny tables, so this is several times faster than
running tests sequentially (available with ``--one-by-one``). Each test is reported as usual.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_THREADS = 6

# These fixtures modify or capture process-wide state, so tests that use them run sequentially.
_EXCLUSIVE_FIXTURES = {"monkeypatch", "caplog", "capsys"}

_OUTCOME = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--one-by-one", action="store_true", help="do not run tests in threads"
    )


@pytest.fixture(scope="module", autouse=True)
def run_module(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> None:
    def resolve_argument(test: pytest.Function, name: str):
        if name == "tmp_path":
            return tmp_path_factory.mktemp(test.originalname)
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return request.getfixturevalue(name)

    if request.config.getoption("--one-by-one"):
        return
    with ThreadPoolExecutor(_THREADS) as pool:
        for test in request.session.items:
            if test.module is request.module and _EXCLUSIVE_FIXTURES.isdisjoint(
                test.fixturenames
            ):
                param_names = inspect.signature(test.function).parameters
                kwargs = {name: resolve_argument(test, name) for name in param_names}
                test.stash[_OUTCOME] = pool.submit(test.function, **kwargs)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test that has already run, instead of calling it again."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
