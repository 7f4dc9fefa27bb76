"""Column sets and types of the fact table and its inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

# Default evaluation time of the jobs: the moment the bundled data set was taken.
DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 0, 5, tzinfo=UTC)
# Completeness lag before a window counts as closed.
DEFAULT_LAG = dt.timedelta(minutes=5)

# Natural key of a usage fact; NULL user ids are equal to each other.
KEY = ["source_system", "model_id", "window_start", "window_end", "user_id"]

# The nine values an upsert replaces on an existing key.
VALUE_COLUMNS = [
    "provider",
    "model",
    "granularity",
    "measurement_basis",
    "input_tokens",
    "output_tokens",
    "cached_read_tokens",
    "cached_write_tokens",
    "cost_usd",
]

# The canonical record every source is normalised to, in output order.
CANONICAL_COLUMNS = [
    "source_system",
    "provider",
    "model",
    "model_id",
    "window_start",
    "window_end",
    "granularity",
    "measurement_basis",
    "input_tokens",
    "output_tokens",
    "cached_read_tokens",
    "cached_write_tokens",
    "cost_usd",
    "user_id",
]

FACT_COLUMNS = ["id"] + CANONICAL_COLUMNS + ["created_at", "updated_at"]

CANONICAL_TYPES = {
    "source_system": T.StringType(),
    "provider": T.StringType(),
    "model": T.StringType(),
    "model_id": T.StringType(),
    "window_start": T.TimestampType(),
    "window_end": T.TimestampType(),
    "granularity": T.StringType(),
    "measurement_basis": T.StringType(),
    "input_tokens": T.LongType(),
    "output_tokens": T.LongType(),
    "cached_read_tokens": T.LongType(),
    "cached_write_tokens": T.LongType(),
    "cost_usd": T.DecimalType(12, 6),
    "user_id": T.StringType(),
}

CANONICAL_SCHEMA = T.StructType([T.StructField(c, CANONICAL_TYPES[c]) for c in CANONICAL_COLUMNS])

FACT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(CANONICAL_SCHEMA.fields)
    + [T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())]
)

# Allowed values of the two enumerated fact columns.
GRANULARITIES = ["hour", "day", "15min", "month"]
MEASUREMENT_BASES = ["exact", "provider_aggregate", "derived_estimate"]

# Labels that identify one gateway counter series.
SERIES_COLUMNS = ["metric", "job", "instance", "model", "model_id", "user"]

# Gateway counter metric names, by the measure they count.
INPUT_METRIC = "litellm_input_tokens_metric_total"
OUTPUT_METRIC = "litellm_output_tokens_metric_total"
CACHED_METRIC = "litellm_cached_tokens_metric_total"
