"""Column expressions shared by every layer. All are built-in Spark functions,
so they run inside whole-stage code generation."""

from quizlake.functions.columns import (
    epoch_diff, iso_timestamp, pct, ratio, surrogate_key, z_interleave,
)

__all__ = ["epoch_diff", "iso_timestamp", "pct", "ratio", "surrogate_key",
           "z_interleave"]
