"""Look up a ready-made job by its name across the job modules."""

from aquaspark.plans import analysis, download, jobs
from aquaspark.streaming import jobs as streaming_jobs

MODULES = [jobs, download, analysis, streaming_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
