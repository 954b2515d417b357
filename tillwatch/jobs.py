"""Registry of jobs by name. Each module exports its jobs through ``__all__``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    consolidation,
    datasets,
    drift,
    evaluation,
    experiments,
    features,
    ingest,
    monitoring,
    patterns,
    reconciliation,
    refresh,
    release,
    retraining,
    runs,
    scoring,
    training,
)
from tillwatch.streaming import gauges, live, serving

_DATA_PREP_MODULES = (ingest, consolidation, datasets, features, refresh, patterns)
_MODELLING_MODULES = (training, experiments, retraining, release, evaluation, runs)
_OPERATIONS_MODULES = (
    scoring,
    reconciliation,
    drift,
    monitoring,
    serving,
    live,
    gauges,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_DATA_PREP_MODULES, *_MODELLING_MODULES, *_OPERATIONS_MODULES)
    for name in module.__all__
}
