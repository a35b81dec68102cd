"""Text operations against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import bytebpe, chat, hamming, language, overlap, packing, quality, repeats, rules, tokencount
from marquee.session import checkpoint_root

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, keys string, label string"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
UNIQUE = [" ".join(f"w{n}x{i}" for i in range(80)) for n in range(4)]
# Odd rows: null and empty texts, white space only, repeated rows and ids, ties, control characters, a long text.
TEXTS = [
    (1, f"{UNIQUE[0]} {PASSAGE}\n{UNIQUE[1]}"),
    (2, f"{UNIQUE[2]}\t{PASSAGE} end"),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "One two"),
    (7, "one TWO"),
    (8, UNIQUE[3]),
    (8, UNIQUE[3]),
    (8, "another text under the same id, with its own words and nothing else to say"),
    (None, UNIQUE[3]),
    (9, UNIQUE[3].upper() + " more"),
    (10, "again " * 40),
    (11, "again " * 30),
    (12, "Crème brûlée <|endoftext|> 漢字かな \x1c\x1d  é    'll it's\r\n 12345"),
    (13, "".join(f"Word{i} " for i in range(3000))),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", "k", None) for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_matches_the_rank_rule_and_round_trips(docs, empty):
    import tiktoken

    known = tiktoken.Encoding("t", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=bytebpe.read_ranks(RANKS), special_tokens={})
    encoded = bytebpe.encode_texts(docs, RANKS)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((i, tuple(known.encode_ordinary(t or ""))) for i, t in TEXTS)
    decoded = bytebpe.decode_ids(encoded, RANKS).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in decoded) == Counter((i, t or "") for i, t in TEXTS)
    assert bytebpe.round_trip_digests(empty, RANKS).count() == 0


@pytest.mark.parametrize("chunk, overlap_size", [(10**6, 64), (40, 4)])
def test_token_counts_match_the_library(docs, chunk, overlap_size):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in TEXTS)
    assert Counter(tuple(r) for r in tokencount.count_tokens(docs, BPE, chunk, overlap_size).collect()) == expected


def test_packing_places_every_token_once(docs, empty):
    import zlib

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    own = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in own.collect()}
    rows = packing.pack_documents(own, BPE).collect()
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in pieces)
    for number in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == number)
        assert [o for o, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1]) and sum(n for _, n in own) <= 1024
    assert packing.pack_documents(empty, BPE).count() == 0


def test_differencing_balances_and_window_count_rises():
    windows = packing.difference([8, 7, 6, 5, 4], 2)
    assert sorted(i for window in windows for i in window) == [0, 1, 2, 3, 4]
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in window) for window in windows) == [14, 16]
    assert len(packing.pack_group([6, 6, 6], capacity=10)) == 3


@pytest.mark.parametrize("sizes", [[6, 6, 6], [3], [10], [9] * 20, [1] * 25, list(range(1, 10)) * 4])
def test_windows_are_filled_with_few_cuts(sizes):
    full, loose = packing.full_windows(sizes, capacity=10)
    assert all(sum(length for *_, length in cuts) == 10 for cuts in full) and sum(length for *_, length in loose) < 10
    assert sorted((i, at) for cuts in [*full, loose] for i, start, length in cuts for at in range(start, start + length)) == [(i, at) for i, n in enumerate(sizes) for at in range(n)]
    assert sum(map(len, full)) + len(loose) <= len(sizes) + len(full)


def test_packing_leaves_little_padding_and_few_pieces(spark):
    rng = np.random.default_rng(5)
    texts = [(i if i % 50 else None, " ".join(["word"] * int(n))) for i, n in enumerate(rng.integers(1, 1500, 400))]
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), BPE).collect()
    sequences = len({r.sequence_id for r in rows})
    assert sequences == -(-sum(r.length for r in rows) // 1024)
    assert len(rows) <= len(texts) + 2 * sequences


def removed_words(texts: list[tuple], width: int) -> Counter:
    first: dict[tuple, int] = {}
    for i, text in texts:
        own = words(text)
        for at in range(len(own) - width + 1):
            if i is not None:
                key = tuple(own[at : at + width])
                first[key] = min(first.get(key, i), i)
    out = Counter()
    for i, text in texts:
        own = words(text)
        gone = {j for at in range(len(own) - width + 1) if i is not None and first[tuple(own[at : at + width])] < i for j in range(at, at + width)}
        out[i, len(own), len(gone), hashlib.sha256(" ".join(w for j, w in enumerate(own) if j not in gone).encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("width", [2, 13, 50])
def test_repeats_match_brute_force(docs, width):
    assert Counter(tuple(r) for r in repeats.repeat_digests(docs, width).collect()) == removed_words(TEXTS, width)


@pytest.mark.parametrize("width", [13, 50])
def test_few_words_in_a_partition(spark, width):
    texts = [(n, " ".join(f"w{i}" for i in range(n))) for n in range(61)]
    alone = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "doc_id long, text string")
    assert Counter(tuple(r) for r in repeats.repeat_digests(alone, width).collect()) == removed_words(texts, width)


def test_removing_repeats_keeps_other_columns_and_spacing(docs, empty):
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.filter("doc_id in (1, 2, 3)").collect()}
    assert texts == {1: TEXTS[0][1], 2: f"{UNIQUE[2]}\tend", 3: None}
    assert repeats.remove_repeats(empty).count() == 0


def similar_groups(texts: list[tuple], width: int, percent: int) -> Counter:
    sets = []
    for _, text in texts:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets.append({tuple(own[i : i + width]) for i in range(len(own) - width + 1)} or ({tuple(own)} if own else set()))
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            part = [part[a] if p == part[b] else p for p in part]
    ids = [min((i for (i, _), q in zip(texts, part) if q == p and i is not None), default=None) for p in part]
    return Counter((i, len(s), c) for (i, _), s, c in zip(texts, sets, ids))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_brute_force(docs, width, percent):
    assert Counter(tuple(r) for r in overlap.group_similar(docs, width, percent).collect()) == similar_groups(TEXTS, width, percent)


def test_near_copies_that_are_apart_go_through_the_tree(spark):
    # One text of 100 words, and copies with one to eight words changed: some similar enough, some not.
    rng = np.random.default_rng(4)
    texts = []
    for i in range(60):
        own = [f"v{j}" for j in range(100)]
        for at in rng.choice(100, 1 + i % 8, replace=False):
            own[at] = f"n{i}x{at}"
        texts.append((i, " ".join(own)))
    got = overlap.group_similar(spark.createDataFrame(texts, "doc_id long, text string"), 3, 90)
    expected = similar_groups(texts, 3, 90)
    assert len({c for _, _, c in expected}) > 10
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_keys_of_texts_are_removed_once_near_duplicates_are_known(spark):
    def signed() -> set[str]:
        return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/marquee-scratch/signed-*"))

    before = signed()
    docs = spark.createDataFrame([(1, UNIQUE[0]), (2, UNIQUE[0] + " end"), (3, UNIQUE[1])], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in overlap.keep_one_of_each(docs).collect()) == [1, 3]
    assert signed() == before


def test_one_of_each_group_stays(docs, empty):
    kept = overlap.keep_one_of_each(docs, 3, 90)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, 5, 6, 8, 8, 10, 12, 13])
    assert overlap.keep_one_of_each(empty).count() == 0
    named = docs.withColumn("row_name", F.lit("own")).withColumn("row", F.lit(1))
    assert overlap.keep_one_of_each(named, 3, 90).filter("row_name = 'own' AND row = 1").count() == 11


def test_long_rows_stay_in_place(spark, tmp_path):
    spark.createDataFrame(list(enumerate(UNIQUE)), "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    kept = overlap.keep_one_of_each(spark.read.parquet(f"{tmp_path}/texts"))
    assert kept.count() == len(kept.collect()) == len(UNIQUE)
    # No text repeats, so none has to meet another one in a shuffle.
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_more_keys_than_they_can_spare(percent):
    rng = np.random.default_rng(3)
    starts, differences = overlap.size_classes(percent, 2000)
    spared = 0
    for size in rng.integers(1, 1000, 300):
        names = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        # The two sets differ as much as they may: by other n-grams, by more of them, or by both.
        other = int(rng.integers(size, size * 100 // percent + 1))
        common = min(size, -(-percent * (size + other) // (100 + percent)))
        one, two = names[:size], np.concatenate([names[:common], names[size : size + other - common]])
        (keys, spare), (other_keys, other_spare) = (overlap.set_keys(own, starts, differences, percent) for own in (one, two))
        shared = np.intersect1d(keys, other_keys)
        counts = [int(np.sum(shared % 2 == odd)) for odd in (0, 1)]
        assert any(count > max(a, b) for count, a, b in zip(counts, spare, other_spare))
        spared += sum(spare)
    assert spared > 300


def test_texts_that_share_an_id_are_judged_each(spark):
    near = UNIQUE[0] + " more"
    texts = [(1, UNIQUE[0]), (2, near), (2, UNIQUE[1]), (None, UNIQUE[2]), (None, UNIQUE[2] + " more"), (None, UNIQUE[3]), (None, near), (None, UNIQUE[3]), (None, None), (None, " "), (3, ""), (3, "")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    kept = Counter(tuple(r) for r in overlap.keep_one_of_each(table).collect())
    # Either of two near copies without an id may stay.
    assert kept[None, UNIQUE[2]] + kept.pop((None, UNIQUE[2] + " more"), 0) == 1
    kept.pop((None, UNIQUE[2]), None)
    assert kept == Counter([(1, UNIQUE[0]), (2, UNIQUE[1]), (None, UNIQUE[3]), (None, None), (None, " "), (3, ""), (3, "")])
    assert Counter(tuple(r) for r in overlap.group_similar(table).collect()) == similar_groups(texts, 5, 80)


def test_rule_counts_match_brute_force(docs, empty):
    def counts(text: str | None) -> tuple:
        own, text = words(text), text or ""
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        many = Counter(runs)
        lines = [line for line in text.split("\n") if words(line)]
        covered = {j for i, run in enumerate(runs) if many[run] > 1 for j in (i, i + 1, i + 2)}
        return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)

    got = rules.text_counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in got.collect()) == Counter((i, *counts(text)) for i, text in TEXTS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {r.kept for r in rules.judge_texts(docs, labels).filter("n_words < 50").collect()} == {False}
    assert rules.judge_texts(empty, labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 100), (1, 300), (5, 1000), (19, 1000), (30, 1000)]
    tail = rules.binomial_tail(F.col("k"), F.col("n"), 0.02)
    for row in spark.createDataFrame(cases, "k long, n long").select("k", "n", tail.alias("p")).collect():
        exact = sum(comb(row.n, i) * 0.02**i * 0.98 ** (row.n - i) for i in range(row.k + 1))
        assert row.p == pytest.approx(exact if row.k < 0.02 * row.n else 1.0, rel=1e-6)


def test_cutoffs_spare_good_texts(spark):
    # 1500 good texts with few symbols and 300 bad ones with many.
    good = [(i, " ".join(f"g{i}w{j}" for j in range(60)), 1) for i in range(1500)]
    bad = [(2000 + i, " ".join(f"b{i}w{j}###" for j in range(60)), 0) for i in range(300)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in rules.keep_sound_texts(table, table.select("doc_id", "quality")).collect()}
    assert kept == {i for i, _, _ in good}


def test_classifier_on_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        own = [f"word{k}" for k in rng.integers(0, 300, 80)]
        rows.append((i, " ".join(own if i % 2 else [w.upper() + "!!" for w in own]), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(table.filter("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(0, 400, 5)]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good_texts(empty, model).count() == 0
    assert quality.fit_quality(table.limit(0)) is None


def test_pairwise_sum_identity():
    # The linear-time score equals the sum over all pairs of features.
    rng = np.random.default_rng(1)
    size = quality.WORD_SLOTS + quality.N_STATISTICS
    model = quality.FactorisationMachine(0.1, rng.normal(size=size) / 9, rng.normal(size=(size, 3)) / 9, np.zeros(quality.N_STATISTICS), np.ones(quality.N_STATISTICS))
    text = b"a few plain words"
    hashes, counts = quality.word_hashes([text])
    _, slots, values = quality.hashed_words(hashes, counts)
    x = np.zeros(size)
    x[slots] = values
    x[quality.WORD_SLOTS :] = np.clip(quality.text_statistics([text], hashes, counts)[0], -5, 5)
    pairs = sum(x[i] * x[j] * model.factors[i] @ model.factors[j] for i, j in combinations(np.flatnonzero(x), 2))
    assert quality.quality_scores(model, [text])[0] == pytest.approx(1 / (1 + np.exp(-(0.1 + x @ model.weights + pairs))), rel=1e-4)


def test_languages_on_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["eau", "oi", "ent", "que"]}
    rows = []
    for i in range(300):
        lang = list(syllables)[i % 3]
        rows.append((i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter("doc_id % 4 != 2"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, model).collect()}
    assert np.mean([found[i] == rows[i][2] for i in range(2, 300, 4)]) > 0.95
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert {odd[3], odd[4], odd[5]} == {("und", 0.0)} and odd[6][0] in syllables
    assert language.identify_languages(empty, model).count() == 0
    assert language.fit_languages(table.limit(0)) is None


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    codes = [(i, int(c)) for i, c in enumerate(rng.integers(-(2**63), 2**63 - 1, 300))]
    # Many equal codes, near ones, a repeated row and a null id.
    codes += [(300 + i, codes[0][1]) for i in range(40)] + [(400 + i, codes[1][1] ^ (1 << i)) for i in range(20)] + [codes[5], (None, 7)]
    table = spark.createDataFrame(codes, "vec_id long, code long")
    got = hamming.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), 5).collect()
    distinct = {i: c for i, c in codes if i is not None}
    for query in [i for i in distinct if i % 50 == 0]:
        expected = sorted(((distinct[query] ^ c) % 2**64).bit_count() * 10**6 + i for i, c in distinct.items() if i != query)[:5]
        assert [r.distance * 10**6 + r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])] == expected


def test_segments_stay_narrow_among_very_many_codes(spark):
    rng = np.random.default_rng(7)
    codes = [int(c) for c in rng.integers(-(2**63), 2**63 - 1, 50)]
    codes += [codes[0] ^ (0b1001 << i) for i in range(0, 60, 9)]
    table = spark.createDataFrame(list(enumerate(codes)), "first_id long, code long")
    got = hamming.nearest_codes(table, spark.createDataFrame([(codes[0],)], "query long"), 5, 10**9).collect()
    assert sorted(r.distance * 1000 + codes.index(r.code) for r in got) == sorted(((codes[0] ^ c) % 2**64).bit_count() * 1000 + i for i, c in enumerate(codes))[:5]


def test_few_rows_are_sent_for_each_query(spark, monkeypatch):
    rng = np.random.default_rng(8)
    codes = [int(c) for c in rng.integers(-(2**63), 2**63 - 1, 3000)]
    table = spark.createDataFrame(list(enumerate(codes)), "first_id long, code long")
    sent, search = spark.sparkContext.accumulator(0), hamming.block_search

    def counted(*args):
        run = search(*args)

        def count(stored, asked):
            sent.add(len(asked))
            return run(stored, asked)

        return count

    monkeypatch.setattr(hamming, "block_search", counted)
    monkeypatch.setattr(hamming, "BLOCK_CODES", 150)  # Blocks hold about 190 codes, so most have two slices.
    got = hamming.nearest_codes(table, spark.createDataFrame([(c,) for c in codes[:20]], "query long"), 5, 3000).collect()
    place = {c: i for i, c in enumerate(codes)}
    for query in codes[:20]:
        expected = sorted(((query ^ c) % 2**64).bit_count() * 10**4 + i for i, c in enumerate(codes))[:5]
        assert sorted(r.distance * 10**4 + place[r.code] for r in got if r.query == query) == expected
    # Random codes this sparse have neighbours some 18 bits away, with hundreds of values to look up in each segment.
    assert 0 < sent.value <= 20 * 6 * (1 + 16) * 2


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chat turns, some holding control strings of this and other templates.
    tricky = r"a <|end|> b \<|role|> </s>[INST] ok [/INST] <\|end|> \\ <<SYS>>"
    layouts = [
        spark.createDataFrame([(1, [("user", tricky), ("assistant", tricky), (None, None)])], "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", tricky)])], "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, "q", None)], "conv_id long, prompt string, completion string"),
        spark.createDataFrame([(1, "sys", "q", "a")], "conv_id long, system string, prompt string, completion string"),
        spark.createDataFrame([(1, "do", "this", tricky)], "conv_id long, instruction string, input string, output string"),
    ]
    expected = [
        [("user", tricky), ("assistant", tricky), ("", "")],
        [("user", "q"), ("assistant", tricky)],
        [("user", "q"), ("assistant", "")],
        [("system", "sys"), ("user", "q"), ("assistant", "a")],
        [("user", "do\n\nthis"), ("assistant", tricky)],
    ]
    for records, turns in zip(layouts, expected):
        formatted = chat.format_chats(chat.canonical_turns(records))
        assert formatted.first().formatted.count(chat.END_MARK) == len(turns)
        row = chat.parse_chats(formatted).first()
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss_texts == [text for role, text in turns if role == "assistant"]
    with pytest.raises(ValueError):
        chat.canonical_turns(layouts[2].withColumn("other", F.lit(1)))


def test_chat_digests_match_brute_force(spark):
    # Made-up chats: control strings inside texts, null and empty texts, astral characters, repeated rows, an empty table.
    said = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (2, 0, "system", None), (2, 1, "user", "a\\b"), (2, 2, "assistant", "𝄞 first\n"), (2, 3, "user", ""), (2, 4, "assistant", "second"),
        (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice"), (4, 0, "user", "x" * 300_000),
    ]
    rows = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    digests = chat.chat_digests(chat.format_chats(chat.canonical_turns(chat.group_turns(rows))))
    expected = set()
    for conv in {row[0] for row in said}:
        own = [(role, text or "") for i, _, role, text in said if i == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in own)
        expected.add((conv, len(own), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in digests.collect()} == expected
    assert chat.chat_digests(chat.format_chats(chat.canonical_turns(chat.group_turns(rows.limit(0))))).count() == 0


def test_nearest_codes_of_an_empty_table(spark):
    coded = hamming.binary_codes(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert hamming.nearest_neighbours(coded, coded, 3).count() == 0


def test_huge_texts_without_spaces_are_counted_by_chunks():
    rng = np.random.default_rng(8)
    pieces = ["東京都に行く", "。", "、", "ab", "It's", "don't", "''s", "'ll", "2024", "½", "é", "!?", "<|endoftext|>", "\n", "  ", " x", "€", "𝄞"]
    counter = tokencount.TokenCounter(BPE, chunk=60, overlap=8)
    for _ in range(300):
        text = "".join(rng.choice(pieces, 120))
        assert counter.count_huge(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))
    # Punctuation is enough to keep chunks short.
    counter, longest, starts = tokencount.TokenCounter(BPE), [], tokencount.TokenCounter._starts
    counter._starts = lambda text: longest.append(len(text)) or starts(counter, text)
    text = "東京都に行く、そして帰る。" * 20_000
    assert counter.count_huge(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))
    assert max(longest) <= tokencount.CHUNK + tokencount.OVERLAP
