"""Registry of named queries. Each takes a Spark session and a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklake import market, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: getattr(package, name)
    for package in (plans, quality, market, models, streaming)
    for name in package.__all__
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return QUERIES[name].__doc__.partition("\n")[0]
