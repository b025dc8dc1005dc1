"""Tokenizing lines the way the JVM's ``String.split(" ")`` does.

Rules: split on every single space U+0020; leading and inner empty tokens stay, trailing empty
tokens are dropped; the empty line gives one empty token; a line of only spaces gives none;
tabs, carriage returns and other white space stay inside tokens. A NULL line gives no tokens.

``rtrim`` without a trim string removes only U+0020, so ``split(rtrim(v), ' ', -1)`` keeps
exactly the non-trailing tokens.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(value: str | Column = "value") -> Column:
    """ARRAY<STRING> of the tokens of a line; NULL for a NULL line."""
    v = _col(value)
    trimmed = F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(value: str | Column = "value") -> Column:
    """Number of tokens of a line, 0 for NULL, without materialising the tokens."""
    v = _col(value)
    trimmed = F.rtrim(v)
    spaces = F.length(trimmed) - F.length(F.regexp_replace(trimmed, " ", ""))
    return (
        F.when(v.isNull(), F.lit(0))
        .when(v == F.lit(""), F.lit(1))
        .when(trimmed == F.lit(""), F.lit(0))
        .otherwise(spaces + 1)
        .cast("bigint")
    )


# Words for trend reading: maximal runs of Unicode letters, marks and digits (categories L, M, N).
WORD_RUN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@F.pandas_udf(T.StringType())
def nfkc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFKC form, then default lower-casing. Spark has no built-in Unicode normaliser,
    so this one step runs in Python on Arrow batches; everything around it stays in the JVM."""
    return values.str.normalize("NFKC").str.lower()


def normalized_words(value: str | Column = "value") -> Column:
    """ARRAY<STRING> of case- and form-folded words; punctuation and white space separate words."""
    return F.regexp_extract_all(nfkc_lower(_col(value)), F.lit(WORD_RUN_PATTERN), 0)
