"""Text normalisation that Spark has no built-in for.

Tags are folded with Unicode NFKC (full-width forms to ASCII), lower-cased,
trimmed and have inner white-space runs collapsed. NFKC needs Python's
`unicodedata`, so this runs as an Arrow-batched pandas UDF; everything else
in the tag job stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_tag_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(T.StringType())
def normalise_tag(tags: pd.Series) -> pd.Series:
    return tags.map(normalise_tag_text, na_action="ignore")
