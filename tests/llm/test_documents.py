"""Operators over documents, on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dealerlens.llm import near_duplicates, suffix_tree
from dealerlens.llm.benchmark_leaks import find_benchmark_leaks
from dealerlens.llm.components import connected_components
from dealerlens.llm.language import identify_languages
from dealerlens.llm.near_duplicates import group_near_duplicates
from dealerlens.llm.pieces import encode_pieces, piece_table
from dealerlens.llm.sharding import assign_shards, shard_documents
from dealerlens.llm.simhash import fingerprint_with_edits, near_fingerprints
from dealerlens.llm.suffix_tree import SMOOTHING, WordContexts, score_with_suffix_tree
from dealerlens.llm.token_files import Boundaries, PieceEncoder, read_token_files, write_token_files
from dealerlens.llm.toxicity import Lexicon, fit_toxicity, score_toxicity
from dealerlens.llm.words import find_words, text_bytes
from dealerlens.session import cut_lineage

# "position", "key" and "shard" clash with names that the operators use inside.
COLUMNS = "doc_id long, text string, lang string, position string, key string, shard string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng, n):
    return " ".join(rng.choice(["red", "green", "blue", "house", "tree", "river", "stone", "cloud", "winter", "paper"], n).tolist())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    base = words(rng, 120)
    rows = [(i, words(rng, int(rng.integers(5, 80)))) for i in range(40)]
    rows += [(50, base), (51, base), (52, base.replace("red", "rot", 1)), (53, base.upper())]
    return rows + [(60, None), (61, ""), (62, " \n\t"), (63, "one"), (64, "été 日本 😀  two  spaces "), (65, words(rng, 30_000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "p", "k", "s") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates_match_brute_force(documents, texts):
    def runs(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: runs(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = group_near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_crowd(spark):
    rng = np.random.default_rng(5)
    base = words(rng, 200).split()
    rows = []
    for i in range(150):
        own = list(base)
        own[i] = f"changed{i}"
        rows.append((i, " ".join(own)))
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_strays_of_a_crowd_are_not_paired_as_rows(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = [f"w{n}" for n in range(200)]
    rows, written = [(0, " ".join(base))], []
    for i in range(1, 400):
        own = list(base)
        for place in rng.choice(20, 8 if i % 4 == 0 else 1, replace=False):
            own[10 * place + 5] = f"changed{i}at{place}"
        rows.append((i, " ".join(own)))

    def count_rows(df, name):
        out = cut_lineage(df, name)
        written.append(out.count() if name == "alike" else 0)
        return out

    monkeypatch.setattr(near_duplicates, "cut_lineage", count_rows)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i if i % 4 == 0 else 0 for i in range(400)}
    assert sum(written) < 20 * len(rows)


def test_a_crowd_of_texts_below_the_threshold_makes_few_rows(spark, monkeypatch):
    base, written = [f"w{n}" for n in range(200)], []
    rows = []
    for i in range(300):
        own = list(base)
        for k in range(7):
            own[(i + 28 * k) % 200] = f"changed{i}at{k}"
        rows.append((i, " ".join(own)))
    rows.append((300, rows[299][1] + " end"))

    def count_rows(df, name):
        out = cut_lineage(df, name)
        written.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "cut_lineage", count_rows)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**{i: i for i in range(300)}, 300: 299}
    assert sum(written) < 120 * len(rows)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(5, 5), (90, 80)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 80: 80, 90: 80}


def test_fingerprints_follow_the_edit(documents, texts):
    rows = {r.doc_id: r for r in fingerprint_with_edits(documents).collect()}
    ordered = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for k, (i, text) in enumerate(ordered):
        text, other = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        n = len(text)
        edited = text[:n - n // 2] + other[:n // 2]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
    assert rows[50].fingerprint == rows[51].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())


def test_near_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(1)
    values = [int.from_bytes(rng.bytes(16)) for _ in range(20)]
    values += [v ^ sum(1 << int(b) for b in rng.choice(128, k, replace=False)) for v, k in zip(values, [1, 3, 5, 7, 8, 20], strict=False)]
    prints = [f"{v:032x}" for v in values]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    found = {(r.fingerprint, r.near_fingerprint, r.distance) for r in near_fingerprints(df, df, 7).collect()}
    assert found == {(p, q, (a ^ b).bit_count()) for p, a in zip(prints, values, strict=True) for q, b in zip(prints, values, strict=True)
                     if 0 < (a ^ b).bit_count() <= 7}


def test_shards_are_even_and_keep_equal_texts(spark, documents, texts):
    rows = shard_documents(documents, 3).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts}
    by_shard = [sorted(r.slot for r in rows if r.shard == s) for s in range(3)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[50] == shard[51]
    # One group that is larger than a shard must be split, and the rest still be even.
    hot = spark.createDataFrame([(i, "same" if i < 60 else str(i)) for i in range(100)], "id long, link string")
    counts = [r["count"] for r in assign_shards(hot, 7, "link", "id").groupBy("shard").count().collect()]
    assert sorted(counts) == [14] * 5 + [15] * 2


def test_token_files_hold_the_tokenizers_ids(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    write_token_files(documents, f"{tmp_path}/ids", tokenizer("byte_bpe_50k.json"), segment_ids=500)
    rows = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for i, text in sorted(texts):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_piece_encoder_with_odd_spaces():
    rng = np.random.default_rng(2)
    odd = ["".join(rng.choice(list(" ab\n\té1'. 　"), int(rng.integers(1, 25))).tolist()) for _ in range(2000)]
    encoder = PieceEncoder(tokenizer("byte_bpe_50k.json"))
    ids, starts = encoder.encode(pa.array(odd))
    expected = [x.ids for x in encoder._tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == expected


@pytest.mark.parametrize("count", [0, 1, 3, 255, 256, 257, 2000])
def test_boundaries_round_trip(count):
    values = np.cumsum(np.random.default_rng(count).integers(0, 3000, count))
    packed = Boundaries.pack(values)
    assert packed.all().tolist() == values.tolist()
    assert [packed.select(i) for i in range(count)] == values.tolist()


def test_pieces_match_the_model(documents, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = {r.doc_id: r for r in encode_pieces(documents, path).collect()}
    for i, text in texts:
        assert rows[i].piece_ids == model.encode(text or "") and rows[i].decoded == (text or "")
    code = "\n".join(" " * n + "return x" for n in range(40))
    raw = np.frombuffer(code.encode(), dtype=np.uint8)
    assert piece_table(path).encode(raw, np.array([0, len(raw)]))[0].tolist() == model.encode(code)


def test_benchmark_leaks(spark, texts):
    rng = np.random.default_rng(9)
    item = " ".join(f"w{n}" for n in rng.integers(0, 5000, 40))
    edited = item.split()
    edited[7] = "other"
    docs = [*texts, (70, words(rng, 50) + " " + item.upper() + " " + words(rng, 50)), (71, " ".join(edited)), (72, " ".join(item.split()[:15])), (None, item)]
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "...", "x"), (4, "lone pair", "x")], "item_id long, text string, doc_id string")
    found = find_benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(70, 1), (71, 1), (None, 1)}


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    kinds = {"aa": ["oko", "lumo", "tarin", "vesk"], "bb": ["schi", "gretz", "plumb", "worf"]}
    rows = [(i, " ".join(rng.choice(kinds[lang], 30).tolist()), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(200, None, "aa"), (201, "", None), (202, "123 ...", "bb"), (203, "oko lumo", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows)
    assert [found[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert {i for i in found if found[i].held_out} == {i for i in found if zlib.crc32(str(i).encode()) % 4 == 2}


def test_toxicity_of_misspelled_and_quoted_terms(spark):
    rng = np.random.default_rng(6)
    # "blarghead" is an insult made up for the test.
    rows = [(i, words(rng, 30) + (" blarghead! " if i % 4 == 0 else " ") + words(rng, 9)) for i in range(300)]
    odd = [(900, "you blargheed"), (901, None), (902, ""), (903, words(rng, 20))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows + odd, "doc_id long, text string"), labels).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i, _ in rows)
    assert [found[i].predicted for i in (901, 902, 903)] == [0, 0, 0]
    assert found[900].score > found[903].score


def test_misspellings_of_rare_terms_are_found(spark):
    rng = np.random.default_rng(8)
    # "blarghead" and "quzzlewort" are insults made up for the test; few texts hold the second.
    rows = [(i, " ".join([words(rng, 9), *["quzzlewort"] * (i % 120 == 1), words(rng, 9), *["blarghead"] * (i % 2), words(rng, 9)])) for i in range(1600)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    lexicon = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).lexicon
    assert lexicon.match("quzzlewort")[0] == 0
    assert lexicon.match("qozzlewort")[0] == 1


def test_lexicon_edits():
    lexicon = Lexicon({"blarghead": 5.0, "grum*": 2.0})
    assert lexicon.match("blarghead") == (0, 5.0) and lexicon.match("grumble") == (0, 2.0)
    assert all(lexicon.match(w) == (1, 5.0) for w in ("blargheads", "blaghead", "blargheed", "xblarghead"))
    assert all(lexicon.match(w)[0] == 2 for w in ("blargh", "bargheed", "house", "gru"))


def test_misspelled_terms_match_brute_force():
    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        return any(a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:] for k in range(len(b)) if a[:k] == b[:k])

    rng = np.random.default_rng(4)
    terms = ["abcab", "éabcabé", "ccacbabac", "a*b-c"]
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    tried = ["".join(rng.choice(list("abcé"), int(rng.integers(3, 11))).tolist()) for _ in range(20_000)]
    tried += [t[:k] + x + t[k + d:] for t in terms for k in range(len(t) + 1) for d in (0, 1) for x in ("", "a", "é")]
    texts = pa.array([w.strip("*-") for w in tried])
    hits = lexicon.hits(*text_bytes(texts))
    for word, (meant, misspelled, *_) in zip(texts.to_pylist(), hits.tolist(), strict=True):
        assert (meant > 0, misspelled > 0) == (word in terms, word not in terms and any(one_edit(word, t) for t in terms)), word


def test_suffix_tree_base_score_matches_brute_force(documents, texts):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in texts}
    train = [w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws]
    count = {w: train.count(w) for w in {x for ws in tokens.values() for x in ws}}
    size = len(train) + len(set(train)) + 1
    rows = score_with_suffix_tree(documents).collect()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), len(train))
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / size) for w in own))
        assert r.score < 0


def test_suffix_tree_reads_earlier_words(spark):
    sentence = "the old river bends south past every quiet village"
    rows = [(i, sentence) for i in range(100, 140)]
    held_out = [i for i in range(1000, 1200) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = [sentence, " ".join(reversed(sentence.split())), "the old rivers", "the old xqzkjw", "xqzkjw"]
    rows += [*zip(held_out, texts, strict=False), (held_out[4], texts[4]), (held_out[5], texts[4])]
    found = score_with_suffix_tree(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    score = {r.doc_id: r.score for r in found}
    known, turned, near, strange, *_ = (score[i] for i in held_out[:6])
    assert known > turned + 5 and near > strange
    # Rows that share an id score as one that has its own.
    assert len(found) == len(rows) and len({r.score for r in found if r.doc_id in held_out[4:]}) == 1


def test_probabilities_after_word_contexts_match_brute_force(monkeypatch):
    monkeypatch.setattr(suffix_tree, "LEAST_GAIN", -np.inf)
    texts = [[0, 1, 2, 0, 1, 2, 1], [0, 1, 2, 2], [1, 2, 0, 1]]
    numbers, bounds = np.array(sum(texts, [])), np.array([0, 7, 11, 15])
    model = WordContexts(np.arange(3, dtype=np.uint64), np.append(np.bincount(numbers), 3.0))
    for _ in range(2):
        *_, (_, keys, _) = model.follow(numbers, bounds)
        model = model.deepen(*np.unique(keys[keys >= 0], return_counts=True))
    model = model.weigh()
    alone = np.array([0.3, 0.4, 0.3])
    runs = Counter(tuple(t[i:i + n]) for t in [[3, *t] for t in texts] for n in (1, 2, 3) for i in range(len(t) - n + 1))

    def chance(before, word):
        if not before:
            return alone[word]
        seen, followed = runs[before], sum(runs[(*before, w)] for w in range(3))
        return (runs[(*before, word)] + (SMOOTHING + seen - followed) * chance(before[1:], word)) / (seen + SMOOTHING)

    found = 10 ** model.score(numbers, bounds, alone[numbers])
    wanted = [chance(tuple([3, *t][max(0, i - 1):i + 1]), w) for t in texts for i, w in enumerate(t)]
    assert found == pytest.approx(wanted)


def test_words_are_spelled_a_part_at_a_time(monkeypatch):
    held, letters = [], suffix_tree._letters

    def record(words, sample):
        found = letters(words, sample)
        held.append(len(found[0]))
        return found

    monkeypatch.setattr(suffix_tree, "_letters", record)
    found = find_words(*text_bytes(pa.array([" ".join(f"word{n:06}" for n in range(60_000))])))
    tree = suffix_tree.SuffixTree(np.zeros(1, dtype=np.uint64), np.zeros(1))
    assert tree.words(found, np.arange(60_000)) == pytest.approx(np.full(60_000, -11 * np.log10(257)))
    assert sum(held) == 660_000 and max(held) < 300_000


@pytest.mark.parametrize("operator", [group_near_duplicates, fingerprint_with_edits, shard_documents, identify_languages, score_with_suffix_tree])
def test_empty_tables(empty, operator):
    assert operator(empty).count() == 0


def test_threshold_pairs_in_a_crowd_of_strangers(spark):
    """Pairs just above the threshold are found among texts that all share a long passage."""
    rng = np.random.default_rng(8)
    passage = " ".join(f"p{n}" for n in range(150))
    texts = [f"{passage} " + " ".join(f"w{n}" for n in rng.integers(0, 10**9, 170)) for _ in range(1500)]
    pairs = {}
    for i in range(0, 300, 2):
        own = texts[i].split()
        own[-40:] = [f"w{n}" for n in rng.integers(0, 10**9, 40)]
        texts[i + 1] = " ".join(own)
        pairs[i + 1] = i
    rows = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert sum(found[b] == a for b, a in pairs.items()) >= 0.98 * len(pairs)
    assert all(found[i] == pairs.get(i, i) for i in found if found[i] != i)
