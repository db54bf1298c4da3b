"""Memoization of column expressions, to avoid rebuilding them in every job."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the column expressions returned by `build` for the lifetime of the SparkContext.

    Each step in building an expression is a JVM call. For the film rules, this overhead adds up
    to about a second.
    """

    @cache
    def cached_build(_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
