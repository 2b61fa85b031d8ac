"""Ranked search, the trie of conversations and byte pairs against plain versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dealerlens.llm.byte_pairs import BytePairCodec, decode_byte_pairs, encode_byte_pairs
from dealerlens.llm.prefix_trie import build_prefix_trie
from dealerlens.llm.ranked_search import rank_documents
from dealerlens.llm.words import text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=BytePairCodec(ranks).ranks, special_tokens={})


def scores(docs, queries, top):
    def terms(text):
        return Counter(x.lower() if x.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), x)
                       for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    held = [(i, c) for i, text in docs if (c := terms(text))]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(queries):
        found = []
        for i, c in held:
            size = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                        for t in terms(text) if t in c)
            found += [(-score, i)] if score and i is not None else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])]
    return sorted(out, key=str)


def test_ranks_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "日本", "ÉTÉ"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 340)] + [(400, None), (401, ""), (402, "\x01-- "), (403, "W1\x00w2_w3"), (None, "w5 w6")]
    docs.append((405, " ".join(rng.choices(vocabulary, k=20_000))))
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(12)]
    queries += [(0, "w1"), (20, None), (21, "?"), (22, "nowhere"), (23, docs[7][1]), (23, docs[7][1]), (None, "w9")]
    found = rank_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, rank string, n int"),
                           spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, query string"), top=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == scores(docs, queries, 10)


def test_ranks_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], "doc_id long, item_id long, text string")
    assert [rank_documents(a, b).count() for a, b in ((none, none), (none, some), (some, none))] == [0, 0, 0]


def trie(sequences):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in m if len(sequences[c]) == len(node)).encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("shard_rows", [3, 16, 2048])
def test_trie_matches_brute_force(spark, shard_rows):
    rng = random.Random(2)
    # Chat turns made up for the test.
    said = [("user", "a b"), ("user", "a"), ("assistant", "a b"), ("user", ""), ("", "hello  there\nyou"), ("usera", " b")]
    sequences = {i: rng.choices(said, k=rng.randint(1, 5)) for i in range(60)}
    sequences |= {i: said[:3] for i in range(100, 125)} | {200: said * 40, 201: said * 40 + said[:1]}
    rows = [(c, k, r or None, t or None, "x") for c, turns in sequences.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(c, k or None, *rest) for c, k, *rest in rows] + [(None, 0, "user", "lost", "x")]
    every = spark.createDataFrame([(i,) for i in [*sequences, 300, 301, 301, None]], "conv_id long")
    found = build_prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string"), every, shard_rows).collect()
    want = trie(sequences | {300: [], 301: []})
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_trie_without_conversations(spark):
    assert build_prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_byte_pairs_match_the_library(ranks, library):
    rng = random.Random(3)
    odd = list("aste'''' \n\t  12.!rvlemdé日😀Ᲊ\x00\x85")
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += ["a" * 3000, " " * 3000 + "x", "ab" * 3000, "<|endoftext|>", "it's 'so' we'll'VE", ""]
    codec = BytePairCodec(ranks, cached=1000)
    for first in range(0, len(texts), 1000):
        part = texts[first:first + 1000]
        data, starts = text_bytes(pa.array(part))
        ids, bounds = codec.encode(data, starts)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [library.encode_ordinary(x) for x in part]


def test_byte_pairs_of_documents(spark, ranks, library):
    texts = {1: "One text's  words\n", 2: None, 3: "", 4: "日本 é", 5: "word " * 40_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    encoded = encode_byte_pairs(docs, ranks)
    rows = {r.doc_id: r for r in encoded.collect()}
    decoded = dict(decode_byte_pairs(encoded, ranks).collect())
    at_once = {r.doc_id: (r.ids, r.decoded) for r in encode_byte_pairs(docs, ranks, decoded=True).collect()}
    for i, text in texts.items():
        raw = (text or "").encode()
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(decoded[i]) == raw and at_once[i] == (rows[i].ids, raw)
        ends = [*rows[i].offsets[1:], len(raw)]
        assert [raw[a:b] for a, b in zip(rows[i].offsets, ends, strict=True)] == [library.decode_single_token_bytes(x) for x in rows[i].ids] if raw else not rows[i].ids
    assert encode_byte_pairs(docs.limit(0), ranks).count() == 0
