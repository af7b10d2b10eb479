"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int) -> tuple[list[str], list]:
    """Texts and labels of at most ``max_rows`` rows that have both, evenly spread by a hash of their id.

    Only ids travel until the choice is made, so no more texts than chosen
    reach the driver.  The same rows always give the same sample.
    """
    usable = rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    order = [F.xxhash64(id_col), F.col(id_col)]
    chosen = usable.select(id_col).orderBy(*order).limit(max_rows).distinct()
    got = usable.join(chosen, id_col, "left_semi").select(id_col, text_col, label_col).collect()
    got.sort(key=lambda r: (r[0], r[1]))
    return [r[1] for r in got[:max_rows]], [r[2] for r in got[:max_rows]]
