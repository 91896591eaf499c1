"""UTF-8 decoding and name normalisation for matching."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input instead of failing the job."""
    return F.try_validate_utf8(raw.cast("string"))


def folded_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, trim surrounding spaces and convert it to lower case.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @F.pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: normalize("NFC", text).strip(" ").lower(), na_action="ignore"
        )

    return normalise_names(name)
