"""Labels brought to their allowed spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.schema import ALLOWED_VALUES, LABEL_FIELDS


def _plain(text: str) -> str:
    """A label without differences of case, spaces and compatible characters."""
    return " ".join(unicodedata.normalize("NFKC", text).split()).lower()


def _standard(column: str) -> Column:
    """The allowed value that a label of ``column`` matches, else the label's own text.

    Spark has no function for compatible characters, so labels pass through Python in Arrow batches;
    each distinct label of a batch is looked at once.
    """
    allowed = {_plain(v): v for v in ALLOWED_VALUES[column]}

    @F.pandas_udf("string")
    def spelled(labels: pd.Series) -> pd.Series:
        known = {label: allowed.get(_plain(label), label) for label in labels.dropna().unique()}
        return pd.Series([known.get(label) for label in labels], dtype=object)

    exact = F.col(column).isNull() | F.col(column).isin(*ALLOWED_VALUES[column])
    return F.when(exact, F.col(column)).otherwise(spelled(F.col(column))).alias(column)


def standardise_labels(typed: DataFrame) -> DataFrame:
    """``typed`` lines with the allowed spelling of every label that matches an allowed value.

    Labels match if they differ in case, spaces at the ends or in number, or compatible characters such
    as full-width letters. Others keep their exact text, and nulls stay null.
    """
    return typed.select(*[_standard(c) if c in LABEL_FIELDS else F.col(c) for c in typed.columns])
