"""Corpus operators against brute-force versions, round trips and held-out accuracy, on
small made-up rows with NULLs, repeats, ties, empty and very long texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorhouse.llm import exact_dedup, language, mixing, packing, pages, passages, phrases, private, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, row int, name string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up(n: int = 60) -> list[tuple]:
    """Made-up documents; columns ``row`` and ``name`` clash with names operators use inside."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeö", k=rng.randint(1, 7))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 200]))
        if i % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage
        rows.append((i, "\t ".join(words), "xx", f"s{i % 3}", 1, "n"))
    rows += [(n, rows[8][1].replace("\t", ""), None, None, None, None), (n + 1, None, None, None, 1, None)]
    rows += [(n + 2, "", "xx", "s1", 1, "n"), (n + 3, "Word " * 20_000, "xx", "s1", 1, "n"), (None, rows[4][1], "xx", None, 1, "n")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(WORD, text or "")


@pytest.mark.parametrize("options", [{}, {"block_chars": 16, "hash_bits": 5}])
def test_exact_groups(docs, options):
    got = exact_dedup.duplicate_groups(docs, **options).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub("[ \t-\r]+", " ", r.text or "")].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_without_copies_keeps_columns_and_one_row_per_text(docs, empty):
    repeated = docs.union(docs)
    left = exact_dedup.without_copies(repeated)
    assert left.columns == docs.columns
    assert left.count() == len({re.sub("[ \t-\r]+", " ", r.text or "") for r in docs.collect()})
    assert exact_dedup.without_copies(empty).count() == 0


def slow_fingerprint(text):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if found and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("per_subtree", [4, 1 << 15])
def test_near_duplicate_components(spark, docs, per_subtree):
    got = simhash.near_duplicates(docs, max_bits=6, per_subtree=per_subtree).collect()
    rows = [(r.doc_id, slow_fingerprint(r.text)) for r in docs.collect()]
    parent = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 6 and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    smallest = {p: min((rows[i][0] for i, q in enumerate(parent) if q == p and rows[i][0] is not None), default=None) for p in parent}
    expected = Counter((i, f"{fp:016x}", smallest[p]) for (i, fp), p in zip(rows, parent))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected


def test_subtree_join_finds_every_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), np.uint64)
    keys = np.unique(centres[:, None] ^ flips)
    a, b = simhash.join_subtrees(keys, keys, 2, 63)
    assert (np.bitwise_count(a ^ b) >= 1).all()
    assert len(a) == len(keys) - 40  # each centre's flips are two bits apart


@pytest.mark.parametrize("group", [2, 50_000])
def test_repeated_passages(spark, docs, empty, group):
    # Two more documents that repeat one line, and one that repeats a single word.
    line = "this line of fourteen made up words is printed again and again by mistake "
    more = [(900, "start " + line * 30), (901, line * 20 + "end"), (902, "Word " * 50)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [((1 << 62) if r.doc_id is None else r.doc_id, words(r.text)) for r in docs.collect()]
    first = {}
    for i, found in sorted(rows):
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k : k + 13]), i)
    expected = {}
    for i, found in rows:
        gone = set()
        for k in range(len(found) - 12):
            if first[tuple(found[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    got = passages.without_repeats(docs, group=group).collect()
    assert {(1 << 62) if r.doc_id is None else r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 0
    assert passages.without_repeats(empty).count() == 0


def test_frequent_passages_are_named_with_their_smallest_document(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(20))
    own = lambda: " ".join(str(rng.random()) for _ in range(20))
    rows = [(i, f"{own()} {passage} {own()}" if i % 3 == 1 else own()) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, text string").repartition(7)
    for sample in (10_000, 300):
        _, lowest = passages.frequent_windows(table, 13, 5, 50, sample)
        found = passage.encode().split()
        assert lowest == {b" ".join(found[i : i + 13]): 1 for i in range(8)}
    assert passages.frequent_windows(table, 13, 5, 600)[1] == {}


def shared_targets(sizes, weights, most):
    """Targets by handing out the total again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / free for s in names}
        above = {s for s in names if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 90}, {"a": 5, "b": 9, "c": 400, "d": 70, None: 30}, {"é": 7, "z": 7, "Z": 7}])
def test_source_targets(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"), (5, 2, 1), 3).collect()
    assert {r.source: r.source_size for r in got} == sizes
    assert {r.source: r.target for r in got} == pytest.approx(shared_targets(sizes, (5, 2, 1), 3))


def test_mix_reaches_targets(spark, empty):
    rows = [(i, "w " * (1 + i * 7 % 50), "xx", None if i % 5 == 4 else f"s{min(i % 5, 2)}", 1, "n") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mix = mixing.mix(docs, per_bucket=100).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    total, taken, target = sum(r["size"] for r in mix), Counter(), {}
    for r in mix:
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert len(mix) == 3000 and math.isclose(sum(target.values()), total, rel_tol=1e-9)
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert target["s0"] == min(3 * sum(r["size"] for r in mix if r.source == "s0"), target["s0"])
    again = mixing.mix(docs.repartition(7), per_bucket=100).select("doc.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mix}
    assert mixing.mixed_documents(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(packing.token_pieces(docs, file, length=256), room=256, per_shard=40).collect()
    expected = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 256):
            part = np.array(ids[at : at + 256], "<u4")
            expected[r.doc_id, at // 256, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(packing.token_pieces(empty, file)).count() == 0


def fewest_bins(lengths, room):
    """The fewest bins that hold all lengths, by trying every placement."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for left in {f for f in free if f >= lengths[i]}:
            rest = list(free)
            rest[rest.index(left)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*free, room - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(4))
def test_packing_needs_few_sequences(spark, seed):
    rng = random.Random(seed)
    lengths = [rng.randint(12, 60) for _ in range(11)]
    rows = [(i, 0, 0, n, 0, rng.randrange(1 << 32)) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, lot long")
    used = packing.pack(pieces, room=100).select("sequence_id").distinct().count()
    assert used == fewest_bins(lengths, 100)


@pytest.mark.parametrize("text", ["Straße don't STOP!!! İstanbul 12,5 naïve été 漢字 <|endoftext|> a_b  x", "ΣΑΣ ... ''s x's"])
def test_word_ids_match_the_tokenizer(text):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.word_ids(definition).of(text), "<u4").tolist() == whole


def test_crossover_keeps_every_piece():
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(200)]
    order = sorted(range(200), key=lambda i: -lengths[i])
    a = packing.best_fit([], order, lengths, 100)
    b = packing.best_fit([], list(range(200)), lengths, 100)
    child = packing.crossover(a, b, lengths, 100, rng)
    assert sorted(i for x in child for i in x) == list(range(200))
    assert max(sum(lengths[i] for i in x) for x in child) <= 100


def test_quality_on_held_out_rows(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.scored(docs, model, ["doc_id"]).select("doc.doc_id", "score").collect()}
    held = [r for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum((scores[r.doc_id] >= 0.7) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert quality.good_documents(docs, model).columns == docs.columns


def test_quality_without_labels(spark, docs):
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = {r.score for r in quality.scored(docs, model, ["doc_id"]).collect()}
    assert scores == {0.5}


def test_descent_reaches_the_least_loss():
    # The same dual problem, solved by many small projected gradient steps.
    rng = np.random.default_rng(4)
    found = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(24)]
    values = [v / np.linalg.norm(v) for v in rng.normal(size=(24, 4))]
    signs, cost = np.where(rng.random(24) < 0.5, 1.0, -1.0), rng.uniform(0.3, 1.5, 24)
    full = np.zeros((24, 13))
    full[:, -1] = 1
    for row, at, value in zip(full, found, values):
        row[at] = value
    signed = full * signs[:, None]
    alpha = np.zeros(24)
    for _ in range(50_000):
        alpha = np.clip(alpha - (signed @ (signed.T @ alpha) - 1) / 50, 0, cost)
    weights = quality.descend(list(zip(found, values)), signs, cost, 12, passes=3000)
    assert weights == pytest.approx(signed.T @ alpha, abs=1e-3)


def test_viterbi_finds_the_best_path():
    # Several documents at once, each against every possible labelling.
    rng = np.random.default_rng(6)
    sizes = np.array([6, 5, 5, 2, 1])
    starts = np.cumsum(sizes) - sizes
    for penalty in (0.1, 0.7, 2.0):
        scores = rng.normal(size=(sizes.sum(), 3)).astype(np.float32)
        labels = language.viterbi(scores, starts, sizes, penalty)
        for start, n in zip(starts, sizes):
            def value(path):
                return sum(scores[start + i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

            best = max(map(value, itertools.product(range(3), repeat=int(n))))
            assert value(labels[start : start + n].tolist()) == pytest.approx(best, abs=1e-4)


def test_language_on_held_out_rows(spark, small, empty):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    held = [r for r in docs.collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert language.identify(empty, language.train(empty)).count() == 0


def test_mixed_text_gives_spans(spark):
    # Made-up training texts in two alphabets and two Latin vocabularies.
    rows = [(i, t * 30, lang, None, 1, "") for i, (t, lang) in enumerate([("the cat sat ", "aa"), ("zażółć gęślą jaźń ", "bb"), ("кот сидел ", "cc")] * 8)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    mixed = "the cat sat " * 5 + "кот сидел " * 5 + "zażółć gęślą jaźń " * 4
    cases = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34 --"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(cases, model).collect()}
    assert [(s.lang, s.first_word, s.words) for s in got[1].spans] == [("aa", 0, 15), ("cc", 15, 10), ("bb", 25, 12)]
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3


def phrase_set(text):
    """Phrases by the definition: each is the shortest run of words not seen before."""
    found, i, pieces = set(), 0, phrases.symbols(text)
    while i < len(pieces):
        end = next((j for j in range(i + 1, len(pieces) + 1) if b" ".join(pieces[i:j]) not in found), None)
        if end is None:
            break
        found.add(b" ".join(pieces[i:end]))
        i = end
    return found


def phrase_signature(found):
    """The smallest mixed hash per place, searched phrase by phrase."""
    places = {}
    for phrase in found:
        code = zlib.crc32(phrase) * 0x9E3779B97F4A7C15 % 2**64
        code = (code ^ (code >> 29)) * 0xBF58476D1CE4E5B9 % 2**64
        places[code >> 57] = min(code, places.get(code >> 57, 2**64))
    return [places[i] % 2**16 % 0xFFFF if i in places else 0xFFFF for i in range(128)]


def signature_likeness(a, b):
    filled = [(x, y) for x, y in zip(a, b) if (x, y) != (0xFFFF, 0xFFFF)]
    return sum(x == y for x, y in filled) / len(filled) if filled else 1.0


def test_phrase_fingerprints(docs, empty):
    got = phrases.phrase_fingerprints(docs).collect()
    rows = sorted(((r.doc_id is None, r.doc_id or 0), r.text or "") for r in docs.collect())
    signs = [phrase_signature(phrase_set(text)) for _, text in rows]
    expected = {}
    for i, ((_, key), text) in enumerate(rows):
        after = (i + 1) % len(rows)
        edited = text[: len(text) - len(text) // 2] + rows[after][1][: len(text) // 2]
        edit = phrase_signature(phrase_set(edited))
        shown = ["".join(f"{x:04x}" for x in sign) for sign in (signs[i], edit)]
        alike = [signature_likeness(signs[i], other) for other in (edit, signs[after])]
        expected[rows[i][0]] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *shown, *alike)
    found = {(r.doc_id is None, r.doc_id or 0): tuple(r)[1:] for r in got}
    assert found == expected
    assert phrases.phrase_fingerprints(empty).count() == 0


def test_an_added_character_changes_few_pieces():
    # A long text without spaces and one long word, both made up.
    rng = random.Random(3)
    for alphabet in ("abcdefghijklmnopqrstuvwxyz", [chr(c) for c in range(0x4E00, 0x5200)]):
        text = "".join(rng.choices(alphabet, k=4000))
        pieces, changed = phrases.symbols(text), phrases.symbols(text[:9] + "z" + text[9:])
        assert b"".join(pieces) == text.encode() and max(map(len, pieces)) <= 61
        assert len(set(pieces) - set(changed)) <= 5
    assert phrases.symbols("plain words\tstay whole") == [b"plain", b"words", b"stay", b"whole"]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checked(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return 9 <= len(digits) <= 15 if kind == "phone" else True


def test_personal_data(spark, small):
    # Made-up addresses and numbers, none of them real.
    texts = [
        "a@b.com_x@y.org x@y a@b.c.d, 1.2.3.4.5.6.7.8 999.1.1.1 0012.1.1.1", None, "", "9" * 30_000, "a" * 50_000 + " b@c.d",
        "+49 (30) 1234-5678. 4111 1111 1111 1111 \U0001f600 4111-1111-1111-1111 5", "+1+2+34567890123 \U0001f600a@b.co",
    ]
    rows = [(-1 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"))
    got = {r.doc_id: r for r in private.personal_data(docs).select("*", private.shown("base").alias("shown")).collect()}
    for r in docs.collect():
        spans = sorted(
            (m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, r.text or "") if checked(kind, m[0])
        )
        assert got[r.doc_id].shown == ",".join(f"{private.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert set(map(tuple, got[r.doc_id].base)) <= set(map(tuple, got[r.doc_id].spans))


def added_spans(spark, small, texts):
    """Kinds and texts of the spans found in each text, learned together with a table of documents."""
    docs = spark.createDataFrame(list(enumerate(texts, 10**9)), "doc_id long, text string")
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    got = private.personal_data(docs.union(known)).filter(f"doc_id >= {10**9}").orderBy("doc_id").collect()
    return [[(private.KINDS[s.kind], text[s.start : s.end]) for s in r.spans] for r, text in zip(got, texts)]


def test_personal_data_without_its_signs(spark, small):
    # Made-up addresses and numbers, none of them real.
    cases = {
        "write to jane.doe7 [at] mail4.example [dot] com now": [("email", "jane.doe7 [at] mail4.example [dot] com")],
        "call 1 (569) 555-7279 now": [("phone", "1 (569) 555-7279")],
        "on 2024-01-15 10:30 it was 3.14159265358 and 5d190bd7c06284de91015a36974748794293dd8a": [],
    }
    assert added_spans(spark, small, list(cases)) == list(cases.values())


def test_personal_data_next_to_other_numbers(spark, small):
    # Made-up numbers, none of them real.
    card, spaced, phone = "4111111111111111", "5500 0000 0000 0004", "+1 (826) 555-4081"
    cases = {
        f"paid with {card} {card} today": [("card", card)] * 2,
        f"paid with {spaced} {spaced} {spaced} today": [("card", spaced)] * 3,
        f"call {phone} 190.137.223.204 now": [("phone", phone), ("ip", "190.137.223.204")],
        "call 569-555-7279 569-555-7280 now": [("phone", "569-555-7279"), ("phone", "569-555-7280")],
        "code 1234 5678 9012 3456 and " + "12 13 14 " * 50: [],
    }
    assert added_spans(spark, small, list(cases)) == list(cases.values())


def test_personal_data_learns_from_all_candidates(spark, monkeypatch):
    learned, fit = [], private.GBTClassifier.fit
    monkeypatch.setattr(private.GBTClassifier, "fit", lambda self, df: (learned.append(df.agg(F.sum("weight")).first()[0]), fit(self, df))[1])
    # Made-up addresses, and numbers too long for a phone or card.
    text = F.concat(F.lit("mail u"), "id", F.lit("@example.com, code "), F.col("id") + 10**17, F.lit("000"))
    private.personal_data(spark.range(15_000).select(F.col("id").alias("doc_id"), text.alias("text"))).count()
    assert 23_000 < learned[0] < 25_000  # a fifth of 30,000 candidates is kept apart


PAGE = """<!DOCTYPE html><html><head><title>x</title></head><body><header><a href=/>Site name</a></header>
<nav><ul><li>Home<li>News</ul></nav><div id="cookie-notice">We use cookies, please accept them all now.</div>
<div class="wrap"><div class="content"><h1>Big  news</h1><p>Short.</p><p>A long paragraph with many words &amp; signs that goes on.</p>
<div class="advert">Buy now, cheap things for everyone</div><ul><li>one item</li><li>two item</li></ul><p>Another long
paragraph with many words that goes on.</p><p>End.</p><form><label>Mail</label><input></form></div>
<div class="sidebar"><p>Popular posts are here for you</p></div><section id="comments"><p>I like this very much</p></section>
</div><footer>c 2024</footer></body></html>"""  # made up for the test


def test_main_text(spark):
    blocks = ["Big news", "Short.", "A long paragraph with many words & signs that goes on.", "one item", "two item"]
    blocks += ["Another long paragraph with many words that goes on.", "End."]
    table = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>cut <b>off</b")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract(table, pages.learn_weights(table)).collect()}
    text = "\n\n".join(blocks)
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("cut off", 7)}


@pytest.mark.parametrize("wrapper", ['div class="container has-sidebar"', 'div id="search-result"', 'form id="page"'])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_in_a_marked_wrapper(wrapper, article):
    # A page made up for the test.
    text = "A long paragraph with many words that goes on and on until it ends."
    comments = '<div id="comments"><article class="comment"><p>I like this very much</p></article></div>'
    page = f"<body><{wrapper}><{article}><p>{text}</p></{article}>{comments}</{wrapper.split()[0]}></body>"
    assert pages.main_text(page, {}) == text


@pytest.mark.parametrize("outer", ["article", "main", "div", "body"])
def test_main_text_keeps_headline_and_closing_section(outer):
    # A page made up for the test.
    text = "A long paragraph with many words that goes on and on until it ends."
    body = f'<h1>Big news</h1><div class="meta"></div><div class="entry-content"><div><p>{text}</p></div></div><section><p>The end.</p></section>'
    site = '<div class="top"><a href="/">Home</a> <a href="/news">News</a></div>'
    page = f"<body>{body}</body>" if outer == "body" else f"<body>{site}<{outer}>{body}</{outer}><div><p>All rights reserved</p></div></body>"
    assert pages.main_text(page, {}) == f"Big news\n\n{text}\n\nThe end."
