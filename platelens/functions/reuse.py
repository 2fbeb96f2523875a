"""Memoization of Column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark.sql import Column


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for hashable arguments, such as column names and constants.

    Building each expression node requires JVM calls, and a stream rebuilds its plan for every
    micro-batch. Columns are immutable and session-independent, so they are safe to share.
    """
    cached_build = lru_cache(maxsize=64)(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
