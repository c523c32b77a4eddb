"""Let-binding for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise re-evaluates it in each branch that uses it."""
    return transform(array(value), lambda bound: func(bound))[0]
