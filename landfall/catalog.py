"""Job registry: functions that take ``(spark, data_dir, ...)`` and return a DataFrame, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.learning import demographics, forecast, imputation, patterns
from landfall.plans import (
    build,
    dashboard,
    deliveries,
    editions,
    exports,
    history,
    mart,
)
from landfall.quality import columns, keys, links, positions, profile, repairs, rules
from landfall.reports import (
    access,
    airports,
    cities,
    origins,
    periods,
    ports,
    records,
    states,
    stays,
    visitors,
)
from landfall.sources import delimited, extracts, labels

_MODULES = (
    *(delimited, extracts, labels),
    *(build, deliveries, history, dashboard, editions, exports, mart),
    *(profile, columns, keys, links, rules, positions, repairs),
    *(
        access,
        records,
        periods,
        origins,
        states,
        ports,
        airports,
        cities,
        stays,
        visitors,
    ),
    *(forecast, imputation, patterns, demographics),
)


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and _is_job(member)
}
