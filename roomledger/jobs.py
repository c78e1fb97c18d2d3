"""Registry of all jobs that run over a data directory, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomledger.analytics import queries as analytics
from roomledger.conflicts import queries as conflicts
from roomledger.estimates import queries as estimates
from roomledger.history import queries as history
from roomledger.inspection import cleaning, days, extracts, storage, tallies
from roomledger.learning import queries as learning
from roomledger.models import queries as models
from roomledger.plans import queries as plans
from roomledger.quality import queries as quality
from roomledger.streaming import queries as streaming

_MAIN_MODULES = (
    plans,
    models,
    quality,
    analytics,
    conflicts,
    history,
    streaming,
    estimates,
    learning,
)
_INSPECTION_MODULES = (storage, cleaning, extracts, days, tallies)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MAIN_MODULES + _INSPECTION_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
