import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing


def corpus():
    # Texts made up for the test, with white space and control characters of many kinds.
    rng = random.Random(11)
    blank = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "  ", " 　", "\u0085\n", "\x1c", "\x0b"]
    word = lambda: "".join(rng.choice("abcdeéß漢🙂'$1,.") for _ in range(rng.randint(1, 8)))
    texts = ["".join(word() + rng.choice(blank) for _ in range(int(rng.paretovariate(0.8) * 8) % 6000)) for _ in range(250)]
    return [*texts, None, "", " ", "\n\n\n", "don't  stop ", "x" * 3000, "a b " * 4000, "<|endoftext|> ok", "a  <|endoftext|><|endoftext|>\n b", texts[0], texts[0]]


def test_ids_and_places(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 20)
    texts = corpus()
    rows = packing.pack_documents(spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, length int")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, {})[row.piece] = row
    assert len(rows) == sum(map(len, pieces.values())) and len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = [pieces[i][k] for k in range(len(pieces[i]))]
        assert len(own) == -(-len(ids) // 2048) and [p.length for p in own[1:]] == [2048] * (len(own) - 1)
        at = 0
        for p in own:
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(row.length for row in rows) / 2048 + 1


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= length]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return sorted(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_best_fit_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 101])
    lengths = [min(capacity, int(rng.paretovariate(0.7) * rng.randint(1, 9))) for _ in range(rng.randint(1, 300))]
    counts = {length: lengths.count(length) for length in lengths}
    filled = {}
    places = packing.best_fit_runs(counts, capacity)
    for i, (length, rank, sequence, _) in enumerate(places):
        last = places[i + 1][1] if i + 1 < len(places) and places[i + 1][0] == length else counts[length]
        for k in range(last - rank):
            filled[sequence + k] = filled.get(sequence + k, 0) + length
    assert len(filled) <= len(best_fit_decreasing(lengths, capacity))
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= capacity


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
