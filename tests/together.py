"""Run parametrised test cases concurrently, since small tables leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 5


def run_cases_concurrently(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[object, Future]:
    """Run `run_case` for each `param_name` value in the selected tests that use the fixture; return completed futures by value."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(item.callspec.params[param_name] for item in dependent_tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
