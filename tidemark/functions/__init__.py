"""Column expressions shared by the operators."""

from tidemark.functions.text import (digits_long, split_dropping_trailing,
                                     strict_int, strict_long)
from tidemark.functions.time import (bucket_start, epoch_millis, event_time,
                                     sliding_starts)

__all__ = ["bucket_start", "digits_long", "epoch_millis", "event_time",
           "sliding_starts", "split_dropping_trailing", "strict_int",
           "strict_long"]
