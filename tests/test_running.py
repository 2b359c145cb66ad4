"""Running aggregates per key equal a plain per-key loop, also when one key holds most rows and
spans many blocks (rows made up for the test)."""

import random

from receiptflow.operators.running import running_by_key


def test_running_matches_loop(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}"
        q = rng.choice([1, -1, 0, 1, -1, -1])
        m = i if rng.random() < 0.2 else None
        rows.append((key, i, q, m))
    df = spark.createDataFrame(rows, "key string, seq long, q long, m long")
    got = {(r.key, r.seq): r for r in running_by_key(df, "key", ["seq"], sums=["q"], maxes=["m"],
                                                      block_width=64).collect()}
    state = {}
    for key, seq, q, m in rows:
        s = state.setdefault(key, {"sum": 0, "low": None, "max": None})
        low_prev, max_prev = s["low"], s["max"]
        s["sum"] += q
        s["low"] = s["sum"] if s["low"] is None else min(s["low"], s["sum"])
        r = got[(key, seq)]
        assert (r.q_sum, r.q_low, r.q_low_prev, r.m_max_prev) == (s["sum"], s["low"], low_prev, max_prev), (key, seq)
        if m is not None:
            s["max"] = m if s["max"] is None else max(s["max"], m)
