"""Job registry built from the public functions of each domain's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmpulse.plans.files import queries as files
from firmpulse.plans.history import queries as history
from firmpulse.plans.impact import queries as impact
from firmpulse.plans.ingest import queries as ingest
from firmpulse.plans.models import queries as models
from firmpulse.plans.networks import queries as networks
from firmpulse.plans.news import queries as news
from firmpulse.plans.prices import queries as prices
from firmpulse.streaming import queries as streaming


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes ``(spark, data_dir)`` and runs on a directory of tables."""
    return {
        name: func
        for module in (
            ingest,
            files,
            history,
            news,
            prices,
            impact,
            networks,
            models,
            streaming,
        )
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
