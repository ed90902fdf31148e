"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F, types as T


@F.pandas_udf(T.StringType())
def canonical_symbol(symbol: pd.Series) -> pd.Series:
    """Symbol after Unicode NFKC normalization, trimming and upper-casing.

    NFKC folds full-width letters to ASCII; each spelling in a batch is folded once.
    """
    places, spellings = pd.factorize(symbol)
    folded = [unicodedata.normalize("NFKC", s).strip().upper() for s in spellings]
    return pd.Series([*folded, None], dtype="object").take(places).reset_index(drop=True)
