"""Token files, packing, licences and preferences: round trips and hand-worked rows."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import Counter, defaultdict

import corpus as C
import numpy as np
import pytest
from tokenizers import Tokenizer

from legtrace.llm import licenses, packing, preferences, range_coder, token_files
from legtrace.llm.elias_fano import EliasFano


def _encoded(name, texts):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return [np.array([*e.ids, 2], "<u4") for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("n,top", [(0, 1), (1, 9), (5000, 1), (70_000, 50_000), (9_000, 3)])
def test_range_coder_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n)
    lanes, payload = range_coder.encode(ids, top)
    assert (range_coder.decode(payload, lanes, n, top) == ids).all()


def test_elias_fano_search():
    rng = np.random.default_rng(2)
    for top in (3, 1000, 1 << 62):
        values = np.unique(rng.integers(0, top, 500).astype(np.uint64))
        with tempfile.TemporaryFile() as f:
            s = EliasFano(values, f)
            ask = np.concatenate([values, values + np.uint64(1)])
            place, found = s.successor(ask)
            assert (place == np.searchsorted(values, ask)).all() and (found == np.isin(ask, values)).all()
            assert (s.get(np.arange(len(values))) == values).all()


def test_token_file_round_trip(spark, scratch):
    docs = C.documents(spark)
    path = os.path.join(scratch, "tokens")
    token_files.write_token_file(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, block_ids=500)
    blocks = spark.read.parquet(path)
    assert blocks.count() > 5
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    want, at = Counter(), 0
    for (i, _), ids in zip(rows, _encoded("byte_bpe_50k.json", [t for _, t in rows])):
        want[i, at, len(ids), zlib.crc32(ids)] += 1
        at += len(ids)
    assert Counter(map(tuple, token_files.read_documents(blocks).collect())) == want
    b = blocks.where("n_ids > 100").first()
    with pytest.raises(token_files.DamagedBlock):
        token_files.decode_block(b.payload, b.lanes, b.n_ids, b.vocabulary, b.checksum ^ 1)


def test_packing_places_each_id_once(spark):
    docs = C.documents(spark)
    got = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, group_tokens=9_000).collect()
    rows = docs.collect()
    whole = defaultdict(list)
    for r, ids in zip(rows, _encoded("word_bpe_49k.json", [r.text for r in rows])):
        whole[r.doc_id].append(ids)
    assert all(any(len(x) == r.doc_tokens and zlib.crc32(x[r.start:r.start + r.length]) == r.ids_crc32 for x in whole[r.doc_id]) for r in got)
    assert sum(r.length for r in got) == sum(len(x) for v in whole.values() for x in v)
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0, "no sequence is padded"


def test_packing_balances_cost():
    lengths = [4000] * 10 + [100] * 300
    cost = Counter()
    for _, _, n, s, _ in packing.pack(lengths):
        cost[s] += packing.LINEAR * n + packing.QUADRATIC * n * n
    assert sum(lengths) == sum(n for _, _, n, _, _ in packing.pack(lengths))
    assert len(cost) >= 17


def test_licences_are_declared_or_inherited(spark):
    files = [  # made-up files
        ("a/LICENSE", "Released under the MIT License.\n\nmore words"), ("a/b/x.py", "hello"), ("a/c/y.py", "# Licensed under CC BY 4.0\ncode"), ("a/c/z", "x"),
        ("a/c/d/e", None), ("q", ""), (None, "Released under the MIT License"), ("m/1", "Licensed under CC BY 4.0"), ("m/2", "Released under the MIT License"), ("m/3", "the end"),
    ]
    got = {r.path: (r.licence, r.declared, r.directory) for r in licenses.scan_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", True, None), "a/b/x.py": ("MIT", False, "a"), "a/c/y.py": ("CC-BY-4.0", True, None), "a/c/z": ("CC-BY-4.0", False, "a/c"),
        "a/c/d/e": ("CC-BY-4.0", False, "a/c"), "q": (None, None, None), "m/1": ("CC-BY-4.0", True, None), "m/2": ("MIT", True, None), "m/3": (None, None, None),
    }


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    same = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    turns = [(1, s, k, r, t) for s, last in (("chosen", "good"), ("rejected", "bad")) for k, (r, t) in enumerate([*same, ("assistant", last)])]
    turns += [(2, s, 0, "user", "only") for s in ("chosen", "rejected")] + [(3, "chosen", 0, "assistant", "x"), (None, "other", 0, "user", "y")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.prompt_turns, one.prompt) == (3, "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n")
    assert (one.chosen, one.rejected) == ("<|assistant|>\ngood<|end|>\n", "<|assistant|>\nbad<|end|>\n")
    assert [one.chosen[m.start:m.start + m.length] for m in one.chosen_mask] == ["good<|end|>\n"]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected, got[2].chosen_mask) == (1, "", "", [])
    assert (got[3].prompt_turns, got[3].prompt, got[3].rejected) == (0, "", "")
