"""DataFrame transformations. Publishing output is handled by the jobs in ``plans``."""
