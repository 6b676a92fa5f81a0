"""Fitted parameters and evaluation metrics, stored as name-value pairs in the ``models`` table."""

import logging
from collections.abc import Mapping

from pyspark.sql import functions as F

from fleetlake.schemas import DOUBLE, STRING, schema
from fleetlake.storage.snapshot import create_metadata_df
from fleetlake.storage.tables import Table

log = logging.getLogger(__name__)

# ``kind`` is "parameter" or "quality".
MODELS = Table(
    "models",
    schema(model=STRING, kind=STRING, name=STRING, value=DOUBLE),
    key=("model", "kind", "name"),
)

Parameters = dict[str, float]
