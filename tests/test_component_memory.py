"""Tests for Python worker memory usage when computing connected components."""

import tracemalloc

import numpy as np
import pyarrow as pa

from skyledger.operators.components import MAX_EDGES_PER_TASK, _label_local_components


def test_largest_task_peak_memory_is_under_200_mb():
    sources = np.arange(MAX_EDGES_PER_TASK)
    edges = pa.record_batch({"source": sources, "target": sources // 10 * 10})
    tracemalloc.start()
    try:
        (labels,) = _label_local_components(iter([edges]), seed=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200e6
    assert len(labels["name"].unique()) == len(sources) // 10
    assert (labels["node"].to_numpy() // 10 == labels["name"].to_numpy() // 10).all()
