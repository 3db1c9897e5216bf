"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kilowatch.plans import (
    expiry,
    history,
    landing,
    predictions,
    prices,
    streams,
    suppliers,
    uploads,
)
