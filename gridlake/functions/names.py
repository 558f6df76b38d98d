"""Normalize person names to a canonical form for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents, extra spaces and a trailing ``Jr.``.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every row.
    """

    @pandas_udf("string")
    def strip_accents_udf(names: pd.Series) -> pd.Series:
        def strip_accents(name: str) -> str:
            decomposed = unicodedata.normalize("NFD", name)
            return "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )

        return names.map(
            lambda name: name if name.isascii() else strip_accents(name),
            na_action="ignore",
        )

    normalized = trim(regexp_replace(lower(strip_accents_udf(column)), " +", " "))
    return regexp_replace(normalized, r" jr\.\z", "")
