"""Memoization of column expressions, which are immutable but take many JVM calls to build."""

import functools
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize ``build`` per SparkContext and arguments. Callers must not mutate the cached result.

    The expressions that transform raw picks into hourly KPIs take about a second to build, and
    nearly every query and job needs them.
    """

    @functools.lru_cache
    def cached_build(
        _: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Built:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
