"""Plain-Python versions of the pricing rules, for checking the Spark operators on small inputs."""

from __future__ import annotations

import math


def type7(sorted_values: list, prob: float):
    n = len(sorted_values)
    if n == 0:
        return None
    h = 1.0 + (n - 1.0) * prob
    lo, hi = math.floor(h), math.ceil(h)
    x_lo, x_hi = float(sorted_values[lo - 1]), float(sorted_values[hi - 1])
    if x_lo == x_hi:
        return x_lo
    return x_lo + (h - math.floor(h)) * (x_hi - x_lo)


def grid():
    for k in range(101):
        p = k * 0.01
        yield k, p, 1.0 - p, 1.0 - p / 2.0


def random_model(rows: list[tuple]) -> dict:
    """rows: (value, priority, key).  Per k: top_mean, rest_rows, sample_size, sample_sum, bounds of the price."""
    values = sorted(r[0] for r in rows)
    out = {}
    for k, p, _, p_half in grid():
        th = type7(values, p_half)
        top = [r[0] for r in rows if r[0] >= th]
        rest = sorted((r for r in rows if r[0] < th), key=lambda r: (r[1], r[2]))
        size = round(len(rest) * ((p / 2.0) / p_half))
        top_mean = round(sum(top) / len(top)) if top else None
        sample = [r[0] for r in rest[:size]]
        s_sum = sum(sample)

        def price(vals):
            m = round(sum(vals) / len(vals)) if vals else 0
            return round((top_mean + m) / 2.0)

        rest_vals = sorted(r[0] for r in rest)
        out[k] = dict(top_mean=top_mean, rest_rows=len(rest), sample_size=size, sample_sum=s_sum,
                      price=price(sample), low=price(rest_vals[:size]),
                      high=price(rest_vals[len(rest_vals) - size:] if size else []))
    return out
