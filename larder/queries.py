"""Registry of built-in queries by name. Each takes a SparkSession and a feed directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.mining import queries as mining
from larder.models import queries as models
from larder.plans import queries as plans
from larder.quality import queries as quality
from larder.reports import queries as reports
from larder.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, models, quality, streaming, reports, mining)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and not name.startswith("_")
    if inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
