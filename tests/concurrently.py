"""Run parametrized test cases concurrently, since a single small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_cases(
    request: pytest.FixtureRequest, check: Callable[[Callable], None]
) -> Iterator[dict[Callable, Future]]:
    """Submit ``check`` for the ``query`` of each selected test that uses the calling fixture, and yield the futures."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(8)
    yield {query: pool.submit(check, query) for query in queries}
    pool.shutdown(cancel_futures=True)
