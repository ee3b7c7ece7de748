import math

import pandas as pd


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def rows_of(df, cols):
    """Spark or pandas rows as a sorted list of tuples with NaN and nulls made comparable."""
    if hasattr(df, "toPandas"):
        df = df.select(*cols).toPandas()
    else:
        df = df[list(cols)]
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=repr)
