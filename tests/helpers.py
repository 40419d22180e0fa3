import datetime
import math

import pandas as pd


def _norm(v):
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date()
    return v


def frames_equal(left: pd.DataFrame, right: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    """Assert two frames hold the same rows (matched on ``keys``), doubles within tolerance."""
    assert list(sorted(left.columns)) == list(sorted(right.columns)), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    left = left.copy()
    right = right.copy()
    for frame in (left, right):
        for c in cols:
            if pd.api.types.is_datetime64_any_dtype(frame[c]):
                frame[c] = frame[c].dt.date
    l = left[cols].sort_values(keys).reset_index(drop=True)
    r = right[cols].sort_values(keys).reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(l[c].tolist(), r[c].tolist())):
            a, b = _norm(a), _norm(b)
            a_null = a is None or bool(pd.isna(a))
            b_null = b is None or bool(pd.isna(b))
            if a_null or b_null:
                assert a_null and b_null, (c, i, a, b, l.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, i, a, b, l.iloc[i].to_dict())
            else:
                assert str(a) == str(b), (c, i, a, b, l.iloc[i].to_dict())
