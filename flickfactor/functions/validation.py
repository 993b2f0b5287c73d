"""Row validation rules for the rating log and the comment export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star values: 0.5 to 5.0 in steps of one half.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Commenter ids: digits, optionally followed by '.' and zeros (a float export).
_UID_PATTERN = r"^([0-9]+)(\.0+)?\z"


def _on_scale(rating: Column) -> Column:
    return rating.isin(RATING_SCALE) & ~F.isnan(rating)


def is_valid_rating(item_id="item_id", rating="rating", rated_ts="rated_ts") -> Column:
    """True for a rating row that names an item, is on the star scale and has a positive time.

    A plain conjunction (null counts as false in a filter), so the scale test
    and the time test push down to the Parquet scan.
    """
    i, r, t = F.col(item_id), F.col(rating), F.col(rated_ts)
    return i.isNotNull() & t.isNotNull() & (t > 0) & _on_scale(r)


def rating_reject_reason(item_id="item_id", rating="rating", rated_ts="rated_ts") -> Column:
    """First broken rule of a rating row, or null when the row is valid."""
    i, r, t = F.col(item_id), F.col(rating), F.col(rated_ts)
    return (F.when(i.isNull(), F.lit("missing_item"))
            .when(r.isNull() | F.isnan(r), F.lit("missing_rating"))
            .when(~r.isin(RATING_SCALE), F.lit("off_scale"))
            .when(t.isNull() | (t <= 0), F.lit("bad_time")))


def parse_uid(uid="comment_user_uid") -> Column:
    """Commenter id text to BIGINT without passing through a double; null when unreadable."""
    digits = F.regexp_extract(F.trim(F.col(uid)), _UID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def uid_reject_reason(uid="comment_user_uid") -> Column:
    """'missing_uid' or 'bad_uid' for an unreadable commenter id; null when it parses."""
    t = F.trim(F.col(uid))
    missing = F.col(uid).isNull() | (t == "") | F.lower(t).isin("na", "null")
    return F.when(missing, F.lit("missing_uid")).when(parse_uid(uid).isNull(), F.lit("bad_uid"))

