"""Finding words takes memory for a small block of characters, however many texts come at once."""

import tracemalloc

import numpy as np

from cratedig.llm.repeated_passages import parts_and_runs
from cratedig.llm.text import words


def test_words_of_many_texts_need_little_memory():
    text = "every word of this text is counted once more " * 50
    alone = words([text])[0]
    tracemalloc.start()
    hashes, offsets = words([text] * 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(hashes, np.tile(alone, 1000)) and offsets[-1] == len(hashes)
    assert peak < 2 * hashes.nbytes + (18 << 20), peak


def test_passages_of_many_texts_need_little_memory():
    text = "every passage of this text is hashed once more " * 50
    alone = parts_and_runs([text])[2]
    tracemalloc.start()
    hashes = parts_and_runs([text] * 1000)[2]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(hashes, np.tile(alone, 1000))
    assert peak < 20 << 20, peak
