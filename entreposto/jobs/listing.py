"""Job registry: the public functions of this package's modules, keyed by name."""

from __future__ import annotations

import inspect

from entreposto.jobs import (
    audits,
    dimensions,
    facts,
    history,
    identity,
    loads,
    models,
    review_reports,
    sales_reports,
    staging,
)

_MODULES = (
    loads,
    staging,
    identity,
    dimensions,
    history,
    facts,
    sales_reports,
    review_reports,
    audits,
    models,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
