"""Long-run status shares from observed status transitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STEADY_SCHEMA = "profile_name string, status int, probability double"


def cesaro_limit(counts: np.ndarray, doublings: int = 40) -> np.ndarray:
    """Limit of averaged powers ``(1/N) sum_k u P^k`` from the uniform start ``u``.

    ``counts[i, j]`` counts transitions i -> j; rows without transitions become
    absorbing (the status stays where it is).  The average over ``N = 2**doublings``
    powers is formed by repeated doubling: ``S_2N = S_N + S_N P^N``.
    """
    n = counts.shape[0]
    p = counts.astype(float).copy()
    for i in range(n):
        total = p[i].sum()
        if total == 0:
            p[i, i] = 1.0
        else:
            p[i] /= total
    v = np.full(n, 1.0 / n)
    s = v.copy()          # sum of u P^k for k < N, with N = 1
    power = p.copy()      # P^N
    for k in range(doublings):
        s = s + s @ power
        power = power @ power
        power /= power.sum(axis=1, keepdims=True)  # rounding would drift with every squaring
    pi = s / (2.0 ** doublings)
    return pi / pi.sum()


def _steady(pdf: pd.DataFrame) -> pd.DataFrame:
    states = sorted(set(pdf["src"]).union(pdf["dst"]))
    index = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for src, dst, n in zip(pdf["src"], pdf["dst"], pdf["n"]):
        counts[index[src], index[dst]] += n
    pi = cesaro_limit(counts)
    return pd.DataFrame(
        {"profile_name": pdf["profile_name"].iloc[0], "status": [int(s) for s in states], "probability": pi}
    )


def _ship_by_value() -> None:
    """Send this module's functions to Python workers by value, so the workers do
    not need the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stationary_shares(transitions: DataFrame) -> DataFrame:
    """Stationary distribution per profile from ``profile_name, src, dst, n`` counts.

    The counts are already aggregated, so each group holds at most
    (number of statuses)^2 rows; the small matrix algebra runs per group in pandas.
    """
    _ship_by_value()
    return transitions.groupBy("profile_name").applyInPandas(_steady, schema=STEADY_SCHEMA)
