"""Column expressions shared by the jobs. All run inside the JVM."""

from flickfactor.functions.hashing import hash63, uniform01
from flickfactor.functions.validation import (
    RATING_SCALE, is_valid_rating, rating_reject_reason, parse_uid, uid_reject_reason,
)

__all__ = [
    "hash63", "uniform01", "RATING_SCALE", "is_valid_rating", "rating_reject_reason",
    "parse_uid", "uid_reject_reason",
]
