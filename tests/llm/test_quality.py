"""Memory of fitting the quality classifier."""

import tracemalloc

import numpy as np

from rentgrid.llm.quality import FEATURE_BITS, fit_weights


def test_fitting_keeps_no_second_copy_of_the_documents():
    dice = np.random.default_rng(1)
    documents = [dice.permutation(1 << FEATURE_BITS)[:20_000].astype(np.int32) for _ in range(400)]
    tracemalloc.start()
    weights = fit_weights(documents, np.arange(400) % 2, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.any() and peak < sum(own.nbytes for own in documents)
