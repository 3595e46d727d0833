import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.packing import WordTokenizer, assign_sequences, best_fit_plan, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
# Odd spellings, control characters and a special token's text, made up to try the word table.
ODD = ["", None, " ", "It's the END.", "naïve café ÉCOLE! x2 a1b2...", "don't,won't;I'll '' 's", "a\x1cb c\x85d e",
       "ΑΣ ΣΑΣ İstanbul ǅ", "é á, ́x", "x<|endoftext|>y <|startoftext|>", "日本語 テスト。 ok", "**&&& the&&& 12,5%",
       "the and​of", "ﬁn ½ Ⅷ", "word " * 5000]


def test_ids_equal_the_whole_tokenizer():
    whole = Tokenizer.from_file(PATH)
    words = WordTokenizer(PATH)
    for text in ODD:
        if text is not None:
            got = np.frombuffer(words.encode(text), "<u4").tolist()
            assert got == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_plan_fills_sequences_well():
    rng = random.Random(1)
    for capacity in (7, 64, 2048):
        counts = defaultdict(int)
        for _ in range(3000):
            counts[min(capacity, int(rng.expovariate(3 / capacity)) + 1)] += 1
        plan = best_fit_plan(dict(counts), capacity)
        total = sum(k * n for k, n in counts.items())
        filled, seen = defaultdict(int), 0
        for i, (length, rank, first, side, offset) in enumerate(plan):
            after = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
            for r in range(after - rank):
                filled[first + r // side] += length
                seen += 1
        assert seen == sum(counts.values()) and max(filled.values()) <= capacity
        assert len(filled) <= -(-total // capacity) * 1.02 + 1


def test_pieces_round_trip_and_lie_without_gaps(spark):
    rows = [(i, t, -1) for i, t in enumerate(ODD * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = token_pieces(docs, PATH, capacity=64)
    got = assign_sequences(pieces, capacity=64).collect()
    whole = Tokenizer.from_file(PATH)
    texts, lanes = defaultdict(dict), defaultdict(list)
    for r in got:
        assert len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]][r["start"]] = bytes(r["ids"])
        lanes[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t, _ in rows:
        ids = np.frombuffer(b"".join(v for _, v in sorted(texts[i].items())), "<u4").tolist()
        assert ids == whole.encode(t or "", add_special_tokens=False).ids + [0]
    for lane in lanes.values():
        at = 0
        for offset, length in sorted(lane):
            assert offset == at
            at += length
        assert at <= 64
    assert zlib.crc32(b"") == 0 and assign_sequences(token_pieces(docs.limit(0), PATH)).count() == 0
