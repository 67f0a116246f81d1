"""Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a ``submit(action, *args)`` function that runs actions in a thread pool.

    On exit, wait for all actions and raise the first failure, if any, in submission order.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
    for future in futures:
        future.result()
