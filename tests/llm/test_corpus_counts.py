"""Looking up the totals of a block's keys."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tillflow.llm.corpus_counts import look_up, pack, short_keys


def test_a_lookup_needs_little_more_memory_than_its_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2_000_000, dtype=np.uint64)
    asked = np.unique(short_keys(keys))
    answers = pa.table({"owner": [0], "n": [len(asked)], "totals": [pack(asked % np.uint64(1000))]})
    tracemalloc.start()
    found = look_up(answers, keys, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[0] == (short_keys(keys) % np.uint64(1000)).astype(np.int64)).all()
    assert peak < 4 * keys.nbytes
