"""Account intelligence on Spark: a golden table of apps and a ranked sales call list."""

from callsheet.params import Params
from callsheet.plans.market import Market

__all__ = ["Market", "Params"]
