"""Workers return memory that they no longer need."""

import sys

import pyarrow as pa
import pytest

from revline.llm import jaccard_join


def held_mb():
    with open("/proc/self/smaps_rollup") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("Anonymous")) / 1024


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads Linux's figures of a process")
def test_memory_freed_between_batches_is_given_back():
    last = []

    def batches():
        for k in range(3):
            # Made up for the test: many small blocks, the last of which stays and keeps the others' memory in place.
            blocks = [bytes(2000) for _ in range(100_000)]
            last.append(blocks[-1])
            del blocks
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array(["one two three four five six"])], ["id", "text"])

    before = held_mb()
    assert sum(batch.num_rows for batch in jaccard_join._describe(5)(batches())) >= 3
    assert held_mb() - before < 100
