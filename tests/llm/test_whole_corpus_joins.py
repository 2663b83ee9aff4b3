"""Ranked search, phrase mining and the set join on small made-up texts, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hopline.llm import phrases, search, set_join
from hopline.llm.terms import TermReader

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Éru") for b in ("ne", "so", "ta", "vi", "xu", "pe")]
SCHEMA = "doc_id long, text string, lang string, score double, lead long, item int"


def prose(rng, n: int) -> list[str]:
    return rng.choice(WORDS, n, p=np.arange(len(WORDS), 0, -1) / sum(range(len(WORDS) + 1))).tolist()


@pytest.fixture(scope="module")
def rows():
    """Texts of several lengths with near copies, repeats, marks, blanks and missing values."""
    rng = np.random.default_rng(21)
    texts = [None, "", " \t\n", "word", "Word", "...!", "É 字字 ½ a\x1cb", " ".join(prose(rng, 5000))]
    for family in range(4):
        base = prose(rng, 60 + 20 * family)
        for k in range(14):
            texts.append(" ".join(w if rng.random() > 0.003 * k else f"N{rng.integers(99)}" for w in base) + ". End, of it")
    texts += [" ".join(prose(rng, int(n))) for n in rng.integers(1, 90, 60)]
    return [(i * 3, t, [None, "aa", "bb"][i % 3], 0.5, 7, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_terms_are_the_runs_between_separators(monkeypatch):
    texts = ["One two,TWO", None, "", "x" * 300 + " é one"]
    joined, hashes, starts, ends, owners = TermReader(b" ,\n").read(texts)
    words = [joined[a:b].decode() for a, b in zip(starts, ends)]
    assert words == ["one", "two", "two", "x" * 300, "é", "one"] and owners.tolist() == [0, 0, 0, 3, 3, 3]
    assert hashes[0] == hashes[5] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 4
    monkeypatch.setattr("hopline.llm.terms.CHUNK", 64)
    again = TermReader(b" ,\n").read(texts)[1]
    assert (again[[0, 1, 2, 4, 5]] == hashes[[0, 1, 2, 4, 5]]).all() and again[3] not in again[[0, 1, 4]]


def brute_search(docs: dict, items: dict, k: int) -> set:
    terms = {d: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").translate(LOWER))) for d, t in docs.items()}
    sizes = {d: sum(c.values()) for d, c in terms.items()}
    n, total = sum(1 for s in sizes.values() if s), sum(sizes.values())
    found = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))):
            holders = [d for d in docs if term in terms[d]]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holders) + 1)))
            for d in holders:
                tf = terms[d][term]
                scores[d] += weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * sizes[d] * n // total)))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        found |= {(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)}
    return found


def test_search_ranks_as_scoring_every_document_does(spark, docs, nothing, rows, monkeypatch):
    items = {1: "kane LOSO mita word", 2: "字字 N7 end", 3: None, 4: "unheard", None: "kaxu kaxu", 6: " ".join(WORDS)}
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    monkeypatch.setattr(search, "BLOCK", 4)
    index = search.build_index(docs)
    for k in (5, 50):
        assert {tuple(r) for r in search.search(index, asked, k).collect()} == brute_search({r[0]: r[1] for r in rows}, items, k)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 10)
    assert {tuple(r) for r in search.search(index, asked, 5).collect()} == brute_search({r[0]: r[1] for r in rows}, items, 5)
    assert search.search(index, asked.limit(0)).count() == 0 and search.search(search.build_index(nothing), asked).count() == 0


def test_far_blocks_are_not_unpacked():
    reader = TermReader(search.SEPARATORS)
    texts = ["rare common"] * 3 + ["common " + "filler " * 30] * 997
    row = search._shard(np.arange(1000), texts, reader, 1000, 32000)
    row = {n: np.frombuffer(v, np.uint8) if n == "postings" else np.asarray(v) for n, v in row.items()}
    shard = search.Shard(row)
    documents, scores = shard.best(reader.read(["rare common"])[1].view(np.int64), np.array([5000, 1000]), 3, 1)
    assert documents.tolist() == [0, 1, 2] and len(set(scores.tolist())) == 1 and len(shard._unpacked) < 4


def brute_phrases(rows: list, least: int, best: int) -> set:
    counts, n, found = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, of in counts.items():
        wanted = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in wanted.items() for i, j in itertools.combinations(range(len(p) + 1), 2) if 1 < j - i < len(p) and 100 * a >= 80 * of[p[i:j]]}
        scored = []
        for p in wanted.keys() - covered:
            score, cut = min((2000000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        found |= {(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)}
    return found


def test_phrases_match_plain_counts(docs, nothing, rows, monkeypatch):
    want = brute_phrases(rows, 8, 60)
    assert {tuple(r) for r in phrases.collocations(docs, 8, 60).collect()} == want and len(want) > 100
    # Few ranked phrases, so most pairs are counted by key, and tiles that are counted by cell.
    monkeypatch.setattr(phrases, "RANKED", 6)
    monkeypatch.setattr(phrases, "DENSE", 20)
    monkeypatch.setattr(phrases, "HELD_BYTES", 100)
    assert {tuple(r) for r in phrases.collocations(docs, 8, 60).collect()} == want
    assert phrases.collocations(nothing).count() == 0


def test_similar_sets_match_all_pairs(docs, nothing, rows, monkeypatch):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    want = {(d, len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20
    assert {tuple(r) for r in set_join.similar_groups(docs).collect()} == want
    monkeypatch.setattr(set_join, "SMALL_BLOCK", 2)
    assert {tuple(r) for r in set_join.similar_groups(docs).collect()} == want
    monkeypatch.setattr(set_join, "DIFFERENCES_AT_ONCE", 100)
    assert {tuple(r) for r in set_join.similar_groups(docs).collect()} == want
    assert set_join.similar_groups(nothing).count() == 0


def test_sets_that_share_a_passage_only_are_not_compared(spark):
    # Made-up texts: every tenth one has the same passage, a third of the text.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in [*range(i % 10 * 100, i % 10 * 100 + 100), *rng.integers(1000, 10**6, 200)]) for i in range(120)]
    blocks = set_join._blocks(spark.createDataFrame(list(enumerate(texts)), "doc long, text string"), 5, 80).cache()
    assert set_join._near_pairs(blocks, 80).count() == 0 and set_join._led(blocks).count() == 0
