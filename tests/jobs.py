"""Look up a job function by name across the job modules."""

from lakeops.plans import purchase_jobs, reading_jobs, stock_jobs, trip_jobs
from lakeops.streaming import jobs as streaming_jobs

MODULES = [reading_jobs, stock_jobs, trip_jobs, purchase_jobs, streaming_jobs]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
