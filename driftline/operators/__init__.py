"""DataFrame transformations used by the jobs in `driftline.plans`."""
