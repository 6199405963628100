"""Registry of the queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.analytics import queries as analytics
from pickmetrics.audits import queries as audits
from pickmetrics.functions import queries as functions
from pickmetrics.models import queries as models
from pickmetrics.operators import queries as operators
from pickmetrics.operators import steps
from pickmetrics.plans import queries as plans
from pickmetrics.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and "data_dir" in inspect.signature(member).parameters


QUERIES: dict[str, Query] = {
    name: function
    for module in (
        operators,
        plans,
        sources,
        audits,
        analytics,
        models,
        steps,
        functions,
    )
    for name, function in inspect.getmembers(module, _is_query)
}
