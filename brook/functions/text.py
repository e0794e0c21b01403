"""Text normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nfkc(c: Column) -> Column:
    """Unicode NFKC form, computed in the JVM.

    Spark has no built-in normalizer, but Spark 4 ships ICU4J (for
    collations); its static `Normalizer.compose(text, compat=true)` is NFKC
    and is called through `reflect`, so no Python worker is involved.
    Pure-ASCII strings, which NFKC leaves unchanged, skip the call.
    """
    icu = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                          F.lit("compose"), c, F.lit(True))
    return (F.when(c.isNull() | c.rlike(r"^[\x00-\x7F]*$"), c)
            .otherwise(icu))
