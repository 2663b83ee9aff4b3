"""The corpus operators on small made-up texts, against plain Python versions or exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from hopline.llm import byte_bpe, exact_dedup, fingerprints, language, line_dedup, near_dedup, packing, quality, token_files, warc
from hopline.llm.encoding import encoder, vocabulary
from hopline.llm.words import shingle_set, word_hashes

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru") for b in ("ne", "so", "ta", "vi", "xu", "pe")]
SCHEMA = "doc_id long, text string, score double, found string, kept boolean"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    changed = base.replace(" ", " x ", 2)
    odd = [None, "", "  \n ", "word", "Word", "a\x1cb '' 's ½ 字字  \t\n\nx", "<|endoftext|>", base, base.upper(), base, changed, prose(2, 3000)]
    return dict(enumerate(odd + [prose(k, 5 + 7 * k) for k in range(3, 12)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1.5, "x", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe() -> bytes:
    return vocabulary("byte_bpe_50k.json")


def test_words_are_encoded_as_whole_texts_are(bpe, texts):
    reference = Tokenizer.from_buffer(bpe)
    reference.encode_special_tokens = True
    for text in texts.values():
        ids = np.frombuffer(encoder(bpe).encode(text), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, nothing, texts, bpe):
    found = packing.pack(docs, bpe, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = found["offset"] + found["length"]
    assert (ends.groupby(found["sequence_id"]).shift(fill_value=0) == found["offset"]).all() and ends.max() <= 256
    for doc, text in texts.items():
        ids = encoder(bpe).encode(text) + bytes(4)
        pieces = found[found["doc_id"] == doc].sort_values("piece")
        assert pieces["length"].sum() == len(ids) // 4 and (pieces["length"].iloc[1:] == 256).all()
        assert [zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in pieces.itertuples()] == pieces["ids_crc32"].tolist()
    assert packing.pack(nothing, bpe).count() == 0


def test_plans_come_close_to_full_sequences():
    counts = np.bincount(np.random.default_rng(0).integers(1, 2049, 20_000), minlength=2049)
    plan = packing.plan_sequences(counts)
    placed = Counter()
    for repeats, lengths in plan:
        assert sum(lengths) <= 2048
        placed.update({n: repeats * k for n, k in Counter(lengths).items()})
    assert placed == Counter(dict(enumerate(counts.tolist())))
    assert sum(r for r, _ in plan) * 2048 < 1.02 * (counts * np.arange(2049)).sum()


def test_exact_groups_ignore_ascii_case_only(docs, nothing, texts):
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, keep="largest").collect()}
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in texts.items()}
    for i, text in lower.items():
        same = [k for k, t in lower.items() if t == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()) == sorted({min(k for k, t in lower.items() if t == x) for x in lower.values()})
    assert exact_dedup.duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    data = token_files.pack_bits(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (token_files.unpack_bits(data, bits, 1001) == ids).all()


def test_token_files_give_back_every_document(docs, nothing, texts, bpe, tmp_path):
    files = token_files.write_tokens(docs, f"{tmp_path}/files", bpe, end_id=2)
    found = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    start = 0
    for doc, text in sorted(texts.items()):
        ids = encoder(bpe).encode(text) + (2).to_bytes(4, "little")
        assert tuple(found[doc]) == (doc, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    file = token_files.TokenReader(files.first().file)
    assert (file.read(1, file.tokens) == np.concatenate([ids for _, ids in file.documents()])[1:]).all()
    assert token_files.read_documents(token_files.write_tokens(nothing, f"{tmp_path}/none", bpe, 2)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, nothing):
    sounds = {"aa": ["tha", "ing", "wer", "sho"], "bb": ["que", "ado", "ión", "los"]}
    rows = [(i, " ".join("".join(np.random.default_rng(i).choice(sounds[lang], 2)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(table.where("doc_id < 30"))
    found = language.identify(table, profiles).where("doc_id >= 30").collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 -- 3",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, profiles).collect()} == {("und", 0.0)}
    assert language.identify(nothing, profiles).count() == 0 and language.learn_profiles(table.limit(0)).empty


def test_quality_is_learned_from_labels(spark, docs):
    # Made-up junk: every second text has a run of signs after each word.
    rows = [(i, prose(i, 150) if i % 2 else prose(i, 150).replace(" ", "$$$ "), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table, table.where("doc_id < 60").select("doc_id", "quality"))
    assert all((r.score > 0.5) == (r.quality == 1) for r in quality.score_quality(table, model).where("doc_id >= 60").collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    untaught = quality.learn_quality(table, table.limit(0))
    assert untaught.score("any") == 0.5


def test_byte_pairs_merge_as_tiktoken_does(docs, nothing, texts):
    data = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    reference = tiktoken.Encoding("reference", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.round_trip(docs, data).collect()}
    for doc, text in texts.items():
        ids = reference.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        assert tuple(found[doc]) == (doc, len(ids), *digests)
        assert byte_bpe.codec(data).decode(ids) == (text or "").encode()
    assert byte_bpe.round_trip(nothing, data).count() == 0


def test_fingerprints_follow_order_and_edits(spark, docs, nothing):
    base = prose(5, 200).split()
    half = " ".join(base[100:] + base[:100])
    rows = [(0, " ".join(base)), (1, " ".join(base)), (2, " ".join(base[:190])), (3, half), (4, prose(6, 200)), (5, None), (6, "")]
    found = fingerprints.fingerprints(spark.createDataFrame(rows, "k int, text string"), ["k"])
    own = found.where("k = 0").select(found.fingerprint.alias("own"))
    near = {r.k: r.near for r in found.join(own).select("k", fingerprints.likeness("own", "fingerprint").alias("near")).collect()}
    assert near[0] == near[1] == 1 and 1 > near[2] > near[3] > near[4]
    placed = fingerprints.in_ranges(docs).where("NOT guest")
    assert placed.count() == docs.count() and fingerprints.in_ranges(nothing).count() == 0


def brute_components(sets: dict, percent: int) -> dict:
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark, docs, nothing, texts):
    rng = np.random.default_rng(4)
    rows = {i + 100: t for i, t in texts.items()}
    for family in range(3):
        base = prose(family + 50, 80).split()
        for k in range(12):
            copy = [w if rng.random() > 0.012 * k else f"n{rng.integers(99)}" for w in base]
            rows[len(rows) + 200] = " ".join(copy)
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for size in (2, 5):
        want = brute_components({i: set(shingle_set(t, size).tolist()) for i, t in rows.items()}, 80)
        found = near_dedup.near_duplicates(table, shingle_words=size).collect()
        assert {r.doc_id: r.component_id for r in found} == want and all(r.kept == (r.doc_id == want[r.doc_id]) for r in found)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_lines_that_repeat_earlier_ones_go(spark, nothing, monkeypatch):
    rng, rows = np.random.default_rng(8), {}
    bases = [prose(k, 20).split() for k in range(4)]
    for doc in range(30):
        lines = [" ".join(w if rng.random() > 0.08 else f"n{rng.integers(99)}" for w in bases[rng.integers(4)]) for _ in range(3)]
        rows[doc] = "\n".join([*lines, "", "The.", f"only {doc} here"])
    rows |= {50: None, 51: "", 52: "The.\nthe."}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    seen, want = [], set()
    for doc, text in sorted(rows.items()):
        for i, line in enumerate((text or "").split("\n")):
            own = set(line.lower().split())
            if own and any(5 * len(own & s) >= 4 * len(own | s) for s in seen):
                want.add((doc, i))
            seen.append(own)
    assert {tuple(r) for r in line_dedup.repeated_lines(table).collect()} == want
    monkeypatch.setattr(line_dedup, "SMALL_GROUP", 2)
    monkeypatch.setattr(line_dedup, "BLOCK", 3)
    assert {tuple(r) for r in line_dedup.repeated_lines(table).collect()} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert cleaned == {d: t and "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in want) for d, t in rows.items()}
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_unlike_lines_with_common_words_are_not_compared(spark, monkeypatch):
    # The rows and columns of a square of words: each word is in two lines, but no two lines share two words.
    square = np.arange(400).astype(str).reshape(20, 20)
    rows = [(doc, " ".join(words)) for doc, words in enumerate([*square, *square.T])]
    stored, counts = line_dedup.stored, {}

    def counted(df, label):
        table = stored(df, label)
        counts[label] = table.count()
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert counts["lines"] == 40 and counts["line-index"] == 0


def test_archive_records_point_to_their_response(spark, tmp_path):
    page = "<title>A &amp; B</title><script>x<p></script><p>One <b>two</b><br>three<!-- no -->"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    rows = warc.derive(warc.responses_of_pages(pages), f"{tmp_path}/warc").collect()
    assert Counter(r.record_type for r in rows) == {"metadata": 2, "conversion": 2}
    for row in rows:
        with open(row.file, "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.size)).decode()
        assert f"WARC-Refers-To: {row.refers_to}" in record and f"WARC-Block-Digest: {row.block_digest}" in record
        if row.key == 1 and row.record_type == "conversion":
            assert record.endswith("\r\n\r\nA & B\nOne two\nthree\r\n\r\n") and "http://a.example/" in record
    assert warc.derive(warc.responses_of_pages(pages.limit(0)), f"{tmp_path}/none").count() == 0


def test_word_hashes_do_not_depend_on_the_chunk(monkeypatch):
    text = prose(3, 500)
    whole = word_hashes(text)
    monkeypatch.setattr("hopline.llm.words.CHUNK", 64)
    assert (word_hashes(text) == whole).all() and len(set(whole.tolist())) == len(set(text.split()))
    assert not len(word_hashes(None))
