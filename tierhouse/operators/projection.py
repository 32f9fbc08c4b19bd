"""Column selection and renaming to business names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select the columns of ``names`` (old -> new), in its order, renamed."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()])
