"""Tables that operators write between steps."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from churnscope.session import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared table folder and return the stored table.

    Later steps read the files, so a lost executor repeats no earlier work
    and every step sees the same rows. Each call writes a folder of its own;
    the folders under ``steps`` can be removed once the results that read
    them are written.
    """
    path = posixpath.join(table_path(df.sparkSession, "steps"), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
