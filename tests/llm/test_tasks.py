"""Test that batch functions release memory in the Python worker."""

import mmap
from pathlib import Path

import numpy as np

from strongroom.llm.tasks import releasing_memory


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_releasing_memory_frees_temporary_arrays_and_preserves_results():
    rss_samples = []

    @releasing_memory
    def process_batches(batches):
        for batch in batches:
            # Allocate 128 MB. The few arrays still referenced stop the allocator from trimming the heap automatically.
            temp_arrays = [np.full(8000, batch) for _ in range(2000)]
            rss_samples.append(resident_bytes())
            yield temp_arrays[99::100]

    results = list(process_batches(iter([1, 2])))
    assert rss_samples[-1] - resident_bytes() > 90_000_000
    assert [np.unique(result).tolist() for result in results] == [[1], [2]]
