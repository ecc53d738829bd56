"""Run slow parametrized test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor


def start_concurrent_checks(request, check: Callable) -> Iterator[Callable]:
    """Submit ``check`` to a thread pool with the parameters of each selected test in the module.

    Intended for module-scoped fixtures. Yields a function that takes the same parameters, waits
    for that case to finish, and re-raises any exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = [pool.submit(check, **case) for case in cases]
        yield lambda **case: futures[cases.index(case)].result()
        pool.shutdown(cancel_futures=True)
