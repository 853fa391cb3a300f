"""Execution utilities for caching, checkpointing, size limits and parallelism."""

from rollbook.plans.bounds import (
    TooManyRowsError,
    collect_bounded,
    domain_of,
    literal_table,
    measured,
)
from rollbook.plans.parallel import pin_together, run_together, spread
from rollbook.plans.workspace import cached, pin, scratch_folder, staged

__all__ = [
    "TooManyRowsError",
    "cached",
    "collect_bounded",
    "domain_of",
    "literal_table",
    "measured",
    "pin",
    "pin_together",
    "run_together",
    "scratch_folder",
    "spread",
    "staged",
]
