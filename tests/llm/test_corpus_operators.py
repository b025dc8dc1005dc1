"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyscope.llm import (
    decontaminate, language_model, near_duplicates, personal_data, piece_codec, piece_counts, quality_rules,
    repeated_spans, site_quality, token_files,
)
from tallyscope.llm.tagger import Tagger, _lstm, _states
from tallyscope.llm.text import BLOCK_BYTES, blocks, with_least_hashes

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, bucket long, class string, n_words string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words)]
    return ". ".join(" ".join(made[k: k + 9]) for k in range(0, words, 9)) + "."


LONG = _prose(5, 6000)
#: Made up for the tests: copies, near copies, blanks, a long text, personal data and a repeated row.
ROWS = [
    (1, _prose(1, 200)), (2, _prose(1, 200)), (3, _prose(1, 200).replace("a", "A", 1) + " one more word"), (4, None), (5, ""),
    (6, " \n\t "), (7, LONG), (8, "Héllo ▁ wörld\n\n  ＡＢ \x00 <s> 12.5 " + _prose(2, 60)), (9, "word"), (9, "word"),
    (10, "write to jo.doe@mail.example.com or +1 (555) 555-0100 now " + _prose(3, 60)), (None, _prose(4, 80)),
    (11, _prose(6, 60) + " " + " ".join(["same"] * 200)), (12, _prose(7, 100) + "\n" + _prose(8, 70)), (13, _prose(8, 70) + "\n" + _prose(9, 90)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s" if i else None, None, 7, "x", "y") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, True), (2, True), (11, False), (None, True), (3, None)], "doc_id long, good boolean")


@pytest.fixture(scope="module")
def benchmark(spark):
    words = _prose(1, 200).split()
    return spark.createDataFrame([(1, " ".join(words[20:45])), (2, "word"), (3, None), (4, "..."), (None, " ".join(words[30:41]))], "item_id long, text string")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _operators(spark, labels, benchmark, folder):
    def tokens(docs):
        path = f"{folder}/{random.random()}"
        token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), path)
        return token_files.token_spans(spark, path)

    good = labels.where("good").select("doc_id")
    tagger = Tagger(len(personal_data.KINDS) + 1)
    return {
        "language_model": language_model.score_documents,
        "repeated_spans": repeated_spans.without_repeats,
        "site_quality": lambda d: site_quality.site_quality(d, labels, F.col("source"), F.col("lang")),
        "near_duplicates": near_duplicates.duplicate_classes,
        "piece_codec": lambda d: piece_codec.encoding_digests(d, _tokenizer("piece_bpe_32k.model")),
        "personal_data": lambda d: personal_data.personal_data(d, tagger),
        "decontaminate": lambda d: decontaminate.contamination(d, benchmark),
        "piece_counts": lambda d: piece_counts.piece_counts(d, [b"he", b"w"], [b"o", b"r", b"l"]),
        "token_files": tokens,
        "quality_rules": lambda d: quality_rules.quality_verdicts(d, good),
    }


@pytest.mark.parametrize("name", [
    "language_model", "repeated_spans", "site_quality", "near_duplicates", "piece_codec", "personal_data", "decontaminate",
    "piece_counts", "token_files", "quality_rules"])
def test_one_row_per_row_and_none_for_none(spark, docs, labels, benchmark, tmp_path, name):
    run = _operators(spark, labels, benchmark, tmp_path)[name]
    ids = sorted([r.doc_id or 0 for r in run(docs).collect()])
    want = [i or 0 for i, _ in ROWS]
    assert ids == sorted(want if name != "decontaminate" else {*want})
    assert run(docs.limit(0)).collect() == []


def test_stages_keep_the_columns(spark, docs, labels, benchmark):
    good = labels.where("good").select("doc_id")
    tagger = Tagger(len(personal_data.KINDS) + 1)
    for made in (quality_rules.keep_good(docs, good), near_duplicates.one_of_each(docs),
                 decontaminate.without_contaminated(docs, benchmark), personal_data.mask_personal_data(docs, tagger)):
        assert made.schema == docs.schema and made.count() > 0


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes[1] == classes[2] == classes[3] == 1
    assert all(classes[i] == i for i in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13))
    kept = [r.doc_id or 0 for r in near_duplicates.one_of_each(docs).collect()]
    assert sorted(kept) == sorted({i or 0 for i, _ in ROWS} - {2, 3})


def test_short_near_copies_share_a_bucket():
    texts = []
    for k in range(1500):
        words = _prose(k, 8 + k % 33).split()
        texts += [" ".join(words).encode(), " ".join([*words, "added"]).encode()]
    doc, key, count = near_duplicates.shingles(texts)
    bands = near_duplicates.band_keys(doc, key, 3.0 * count, len(texts))
    assert (bands[::2] == bands[1::2]).any(1).all()
    assert (bands[:-2:2] == bands[2::2]).any(1).sum() == 0


def test_sketches_never_rule_out_a_similar_pair():
    rng, idf = random.Random(1), np.full(near_duplicates.BUCKETS, 3, np.float32)
    for changes in range(0, 40, 3):
        words = _prose(changes, 300).split()
        other = list(words)
        for k in rng.sample(range(300), changes):
            other[k] = "changed"
        doc, key, count = near_duplicates.shingles([" ".join(w).encode() for w in (words, other)])
        a, b = (set(key[doc == k].tolist()) for k in (0, 1))
        similarity = len(a & b) / len(a | b)
        x, y = near_duplicates.sketches(doc, key, idf, 2)
        differ = sum(int(v).bit_count() for v in (x ^ y).view(np.uint64))
        assert differ <= (len(a) + len(b)) * (1 - similarity) / (1 + similarity) + 1e-6


def test_codec_equals_the_library(docs):
    import sentencepiece

    path = _tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    codec = piece_codec.load_codec(path)
    rng = random.Random(2)
    parts = ["a", " ", "  ", "▁", "\n", "the", "aaa", "é", "中", "12", "....", "\r\n", ".\r", "tion", "😀", "\x00", "<s>", "”", ",", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [t or "" for _, t in ROWS]
    ids, bounds = codec.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        want = library.encode(text)
        assert ids[a:b].tolist() == want, text
        assert codec.decode(want) == library.decode(want)


def test_token_files_hold_the_library_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", " ", "  ", "'s", "'", "\n", "the", "×", "б", "12", "<|endoftext|>", ".", ",", "!!", "　", "é", "|", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, bounds = token_files.encode(texts, path)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text
    token_files.write_token_files(docs, path, f"{tmp_path}/ids")
    start = 0
    for row in sorted(token_files.token_spans(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start):
        text = next(t for i, t in ROWS if i == row.doc_id)
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_token_cuts_change_no_ids():
    """Made-up texts of white space, signs and letters of one to four bytes, also next to special tokens."""
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    rng = random.Random(4)
    parts = [*"aZ09.,'<|>_\t\r\n\x0b\x1c\x85\xa0×÷éßÀɏʀ²€“”\u2003\u3000жשا中あ한\u0301😀", " ", "  ", " \n", "\n\n", "'re", " schön", " 12",
             "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    ids, bounds = token_files.encode(texts, path)
    want = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    for text, a, b, encoding in zip(texts, bounds, bounds[1:], want):
        assert ids[a:b].tolist() == encoding.ids, text


def test_new_words_take_less_time_than_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    token_files.load_encoder(path)
    library = Tokenizer.from_file(path)
    rng = random.Random(5)

    def seconds(job) -> float:
        start = time.process_time()
        job()
        return time.process_time() - start

    ours, whole = [], []
    for _ in range(5):
        words = [" " + "".join(rng.choices(["th", "er", "on", "an", "re", "ou"], k=7)) for _ in range(10_000)]
        ours.append(seconds(lambda: token_files.encode(["".join(words)], path)))
        whole.append(seconds(lambda: [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]))
    assert min(ours) < min(whole)


@pytest.mark.parametrize("anchors, windows", [(100_000, 200_000), (100_000, 3), (2, 3)])
def test_benchmark_hits_equal_brute_force(docs, benchmark, monkeypatch, anchors, windows):
    """Also with a benchmark too large for every task."""
    monkeypatch.setattr(decontaminate, "MAX_ANCHORS", anchors)
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", windows)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = {}
    for item in benchmark.collect():
        own = words(item.text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k: k + 10]), set()).add(item.item_id)
    for row in decontaminate.contamination(docs, benchmark).collect():
        own, hit, items = words(next(t for i, t in ROWS if i == row.doc_id)), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k: k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    items |= ids
        named = sorted(str(i) for i in items if i is not None)
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(named))
        assert row.items_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()


def test_patterns_equal_the_plain_ones():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    valid = (lambda t, d: True, lambda t, d: all(int(p) <= 255 for p in t.split(".")),
             lambda t, d: 12 <= len(d) <= 19 and personal_data.luhn(d), lambda t, d: 9 <= len(d) <= 15)
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices([*"ab@@..--+ 0123456789()%", "a@b.c", "1.2.3.4", "@b.c"], k=30))
        want = [(m.start(), m.end(), k) for k, p in enumerate(patterns) for m in re.finditer(p, text)
                if valid[k](m.group(), re.sub(r"\D", "", m.group()))]
        assert personal_data.pattern_spans(text) == sorted(want, key=lambda s: (s[0], s[2]))


def test_tagger_reads_as_it_was_trained():
    """The pass that reads texts gives the states of the pass that training uses."""
    weights = Tagger(3).weights
    x = np.random.default_rng(1).integers(0, 66, (40, 7)).astype(np.uint8)
    trained, _ = _lstm(x, weights["table_f"], weights["recur_f"])
    np.testing.assert_allclose(_states(x, weights["table_f"], weights["recur_f"]).transpose(0, 2, 1), trained, atol=1e-5)


def _invented_texts(rng: random.Random) -> list[str]:
    """Made-up texts with made-up items of personal data, single numbers and long stretches without any."""
    def part(plain: float) -> str:
        if rng.random() < plain:
            return rng.choice(["word", "a", "letters", "at", "dot dot", "\u0663\u00e9"])
        return rng.choice([personal_data.invented_span(rng)[0], str(rng.randrange(10 ** rng.randint(1, 10)))])

    sizes = [(3, 0.5), (12, 0.8), (400, 0.9), (400, 0.99)]
    return ["", "7", "1 2 3 4", " ", *(" ".join(part(plain) for _ in range(n)) for n, plain in sizes * 40)]


def test_spans_are_those_of_reading_every_window():
    """Taggers with random weights make runs of any length, also over many windows."""
    texts, found = _invented_texts(random.Random(8)), 0
    for seed in range(12):
        tagger = Tagger(len(personal_data.KINDS) + 1, seed)
        tagger.weights["moves"] += np.eye(tagger.tags, dtype=np.float32) * seed
        whole = Tagger(tagger.tags, seed)
        whole.weights, tag = tagger.weights, whole.tag
        whole.tag = lambda x, places, tag=tag: tag(x)
        got = list(personal_data.find_spans(texts, tagger))
        assert got == list(personal_data.find_spans(texts, whole))
        found += sum(len(spans) > len(base) for base, spans in got)
    assert found > 20


def test_tagger_reads_only_where_a_span_can_be(monkeypatch):
    read = []
    best = Tagger._best
    monkeypatch.setattr(Tagger, "_best", lambda self, x: read.append(x.shape[1]) or best(self, x))
    tagger = Tagger(len(personal_data.KINDS) + 1)
    tagger.weights["bias"][0, 0] = 50  # tags nothing, so that no run leads on to other windows
    plain = "words and the year 2024 " * 100
    list(personal_data.find_spans(["only words " * 500, "", "words " * 500 + "me at home dot org" + " words" * 500], tagger))
    assert sum(read) == 1
    list(personal_data.find_spans([plain], tagger))
    assert sum(read) > 10


def test_tagger_learns_held_out_spans():
    texts = [_prose(k, 120) for k in range(40)]
    tagger = Tagger(len(personal_data.KINDS) + 1)
    tagger.fit(*personal_data.training_windows(texts[:30], 2500, 80))
    x, y = personal_data.training_windows(texts[30:], 300, 80, seed=5)
    found = np.array(tagger.tag(list(x)))
    assert (found == y)[y > 0].mean() > 0.9 and (found == y)[found > 0].mean() > 0.9


def test_greedy_piece_counts():
    rng = random.Random(6)
    entries = sorted({"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)})
    starts, rests = entries[::2], entries[1::2]
    automaton = piece_counts.PieceAutomaton([w.encode() for w in starts], [w.encode() for w in rests])
    for _ in range(3000):
        word, at, pieces = "".join(rng.choices("abcd" if rng.random() < 0.2 else "abc", k=rng.randint(1, 12))), 0, 0
        while at < len(word):
            fits = [w for w in (rests if at else starts) if word.startswith(w, at)]
            if not fits:
                at, pieces = len(word), 1
                break
            at, pieces = at + max(map(len, fits)), pieces + 1
        data = np.frombuffer(word.encode(), np.uint8)
        assert automaton.counts(data, np.array([0]), np.array([len(word)])).tolist() == [pieces], (word, starts, rests)


def test_repeated_passage_goes_from_the_later_document(docs):
    texts = {r.doc_id: r.text for r in repeated_spans.without_repeats(docs).collect()}
    assert _prose(8, 70) in texts[12] and _prose(8, 70)[20:300] not in texts[13] and _prose(9, 90) in texts[13]
    assert texts[1] == _prose(1, 200) and texts[2].strip() == "" and texts[4] is None


def test_passages_within_long_sentences_share_a_span():
    def words(seed, n):
        return _prose(seed, n).replace(".", "").split()

    texts = []
    for k in range(1500):
        passage = words(k, 50)
        texts += [" ".join([*words(10_000 + 2 * k + side, 30), *passage, *words(20_000 + 2 * k + side, 30)]).encode() for side in (0, 1)]
    found = repeated_spans.spans(texts)
    held = [set() for _ in texts]
    for doc, run in zip(found["doc"].tolist(), found["hash"].tolist()):
        held[doc].add(run)
    assert all(a & b for a, b in zip(held[::2], held[1::2]))


def test_language_model_beats_its_base_and_counts_exactly(docs):
    rows = language_model.score_documents(docs).collect()
    train = [t for i, t in ROWS if i is not None and zlib.crc32(str(i).encode()) % 7 != 2]
    tokens = [w for t in train for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]]
    assert {r.train_tokens for r in rows} == {len(tokens)}
    known = [r for r in rows if not r.held_out]
    assert sum(r.n_known for r in known) == len(tokens) and sum(r.score for r in known) > sum(r.base_score for r in known)


def test_surface_counts(docs, labels):
    row = next(r for r in quality_rules.quality_verdicts(docs, labels.select("doc_id")).collect() if r.doc_id == 11)
    assert row.n_words == 260 and row.n_repeat_words == 200 and row.base_failed and not row.kept


def test_first_cut_holds_the_least_hashes(spark):
    keyed = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id") % 4000).alias("k"))
    least = [r.k for r in keyed.where("k IS NOT NULL").distinct().orderBy(F.xxhash64("k")).limit(100).collect()]
    cut = {r.k for r in with_least_hashes(keyed, "k", 100).collect()}
    assert set(least) <= cut and len(cut) < 300
    assert with_least_hashes(keyed, "k", 4000).count() == 4999 and with_least_hashes(keyed.limit(0), "k", 5).count() == 0


def test_blocks_hold_a_small_part_of_a_batch_at_a_time():
    texts = pa.array([None, "", "x" * 3_000_000, *["é" * 1000] * 10_000, None])
    seen = []
    tracemalloc.start()
    for begin, end, block in blocks(texts, texts):
        assert block == [(t or "").encode() for t in texts.slice(begin, end - begin).to_pylist()]
        assert end - begin == len(block) and (sum(map(len, block)) <= BLOCK_BYTES or len([t for t in block if t]) == 1)
        seen += range(begin, end)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == list(range(len(texts))) and peak < 15e6 < texts.nbytes
