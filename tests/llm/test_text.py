import numpy as np

from yieldspark.llm.text import range_hash, running_hash, shingles, short_hash


def mirrored(n):
    """A text of two letters in which each half is the other's mirror image, and the same with swapped letters."""
    bits = [bin(i).count("1") % 2 for i in range(n)]
    return bytes(97 + b for b in bits), bytes(98 - b for b in bits)


def test_regular_texts_do_not_collide():
    for size in (1024, 2048, 1 << 16):
        a, b = mirrored(size)
        assert next(shingles([a], 4)) != next(shingles([b], 4))


def test_equal_ranges_have_equal_hashes_and_others_do_not():
    draw = np.random.default_rng(1)
    data = draw.integers(97, 99, 50_000).astype(np.uint8)
    data[30_000:31_000] = data[200:1_200]
    sums = running_hash(data)
    for hashed in (range_hash, short_hash):
        for size in (1, 7, 60, 400):
            starts = np.arange(0, len(data) - size)
            found = {}
            for start, value in zip(starts.tolist(), hashed(sums, starts, starts + size).tolist()):
                found.setdefault(value, set()).add(data[start : start + size].tobytes())
            assert all(len(x) == 1 for x in found.values())
            assert len(found) == len({data[i : i + size].tobytes() for i in starts.tolist()})
