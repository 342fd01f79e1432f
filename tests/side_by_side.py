"""The marker ``side_by_side``, which runs the cases of a parametrised test in threads.

A job on small input mostly waits for Spark to plan and schedule, so several fit on one machine at
once. Each case gets its own ``spark`` session, ``tmp_path`` and ``folder``, and passes or fails by
itself. All other fixtures are shared.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from tapeline.workspace import Folder

_MAX_WORKERS = 5
_FUTURE_KEY = pytest.StashKey[Future]()


def _run_test_case(case: pytest.Function, fixtures: dict, scratch: Path) -> None:
    spark = fixtures["spark"].newSession()
    case_fixtures = {
        "spark": spark,
        "tmp_path": scratch,
        "folder": Folder(spark, str(scratch / "out")),
    }
    arguments = fixtures | case_fixtures | case.callspec.params
    case.function(
        **{name: arguments[name] for name in signature(case.function).parameters}
    )


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "side_by_side: run the cases of a parametrised test in threads"
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        fixtures = pyfuncitem.funcargs
        with ThreadPoolExecutor(_MAX_WORKERS) as pool:
            for case in pyfuncitem.session.items:
                if case.function is pyfuncitem.function:
                    scratch = fixtures["tmp_path_factory"].mktemp("case")
                    case.stash[_FUTURE_KEY] = pool.submit(
                        _run_test_case, case, fixtures, scratch
                    )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
