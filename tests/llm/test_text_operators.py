"""Text operators against the tokenizer libraries and plain-Python versions, odd rows included."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jaccard_join, longest_match, markov_model, packing, quality_rules, sentence_pieces, token_files, toxicity

# made up for the tests: white space runs, symbols, repeats, other scripts, a very long word
TEXTS = [
    None, "", " ", "a", "  two  spaces \n\n here ", "don't stop 12a ²x <|endoftext|> é ü", "tab\tand\r\nbreak\x0b\x1c x",
    "one two three four five six seven eight nine ten " * 6, "x" * 5000, "日本語 текст 😀 word", "▁ ▁", "a▁b ▁▁ c", "<|endoftext|>", "x  <|endoftext|> y", "the same text", "the same text",
    " ".join(f"w{i}" for i in range(4000)),
]
SCHEMA = "doc_id long, text string, score string, offset int"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns whose names clash with results, and one repeated row."""
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_pieces_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    rows = sentence_pieces.encode_pieces(docs, PIECES).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    assert sentence_pieces.encode_pieces(empty, PIECES).count() == 0


def test_longest_match_counts_equal_greedy_cutting():
    counts = longest_match.LongestMatch(["▁a", "▁ab", "b", "c", "d", "bcd", "▁abcde"])
    assert [counts[w] for w in ("abcd", "abc", "abcde", "a", "zz", "abx")] == [3, 2, 1, 1, 1, 1]


def test_packed_pieces_cover_all_ids_without_gaps(docs, empty, bpe):
    rows = packing.pack(packing.token_pieces(docs, BPE, 64), 64).collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert [x for _, part in sorted(found[i].items()) for x in part] == bpe(text) + [0]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(packing.token_pieces(empty, BPE, 64), 64).count() == 0


def test_two_shorter_pieces_replace_one_that_fits_less_well():
    plan = packing.best_two_fit(np.bincount([6, 3, 2, 2], minlength=11), 10)
    assert plan[0] == ([6, 2, 2], 1)


def test_token_files_round_trip_in_id_order(spark, docs, empty, bpe, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), BPE, end_id=2)
    at = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect():
        ids = bpe(TEXTS[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), BPE, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_code_lengths_keep_to_the_limit():
    lengths = token_files.code_lengths(2 ** np.arange(30), 8)
    assert lengths.max() == 8 and sum(2.0**-lengths) <= 1


def test_jaccard_groups_equal_brute_force(spark, empty, monkeypatch):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    texts = list(TEXTS)
    for _ in range(40):  # near copies of one text, with one to four words changed
        copy = list(base)
        for k in rng.integers(0, 120, rng.integers(1, 5)):
            copy[k] = f"n{rng.integers(0, 9999)}"
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (2000, 6):  # also with a large block cut into parts
        monkeypatch.setattr(jaccard_join, "PART_SETS", size)
        rows = jaccard_join.duplicate_groups(docs, jaccard_join.Likeness(4, 85)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert jaccard_join.duplicate_groups(empty, jaccard_join.Likeness(4, 85)).count() == 0


def test_texts_that_share_a_template_do_not_meet(spark):
    shared = [f"t{i}" for i in range(60)]  # made up for the test: half of each text's words are its own
    docs = [(i, " ".join(shared + [f"own{i}-{k}" for k in range(60)])) for i in range(300)]
    docs += [(300, docs[7][1] + " more")]
    frame = spark.createDataFrame(docs, "key long, text string")
    blocks = jaccard_join._blocks(jaccard_join._described(frame, jaccard_join.Likeness(5, 80)), 80)
    assert blocks.count() == 2


def test_toxic_sentences_are_found_from_document_labels(spark, empty):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        sentences = [" ".join(f"w{x}" for x in rng.integers(0, 50, 6)) for _ in range(5)]
        if i % 3 == 0:
            sentences[2] += " nastyword"
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 200"))
    for r in toxicity.score(docs.where("doc_id >= 200"), model).collect():
        assert (r.score > 0.5) == (r.toxic == 1) == (len(r.offending) == 1)
    odd = toxicity.score(spark.createDataFrame([(1, None, "x")], "doc_id long, text string, score string"), model)
    assert odd.head().score == 0
    assert toxicity.score(empty, toxicity.train(docs.limit(0))).count() == 0


def test_quality_measures_and_filter(docs, empty):
    rows = quality_rules.judged(docs).where("n_words >= 0").collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 100 else set()
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
    assert [r.doc_id for r in quality_rules.judged(docs).where("kept").collect()] == [16]
    assert quality_rules.judged(empty).count() == 0


def test_prose_without_spaces_between_words_is_kept(spark):
    # made up for the test: phrases as long as in ordinary prose, and one text of long tokens
    texts = {
        "chinese": [f"今天的天气非常好我们决定一起去公园散步{a}然后回家吃饭。" for a in "一二三四五六七八九十百千万上下左右前后中外"],
        "japanese": [f"きょうはとてもよいてんきなのでともだちと{a}こうえんへいきました。" for a in "一二三四五六七八九十百千万上下左右前後中外"],
        "thai": [f"วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวน{a}" for a in "กขคงจฉชซญดตถทธนบปผพฟม"],
        "tokens": [f"{a}bcdefghijklmnopqrstuvwxyz" for a in "abcdefghijklmnopqrstu"],
    }
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id string, text string")
    rows = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {k: r.kept for k, r in rows.items()} == {"chinese": True, "japanese": True, "thai": True, "tokens": False}


def test_markov_model_scores_are_probabilities(docs, empty):
    seen = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = markov_model.count_words(seen)
    model = markov_model.train(seen, counts)
    rows = markov_model.score(docs, model, counts).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.score < 0 and r.base_score < 0 and r.n_known == r.n_tokens for r in rows)
    assert np.allclose(model.emit.sum(0), 1) and np.allclose(model.move.sum(1), 1)
    assert markov_model.score(empty, model, counts).count() == 0


def test_markov_states_are_learnt_from_all_texts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"{'ab'[i % 2]}{x}" for x in rng.integers(0, 20, 40)) for i in range(300)]
    seen = spark.createDataFrame([(t,) for t in texts], "text string")
    first = seen.orderBy(F.xxhash64("text")).head().text
    seen = seen.union(spark.createDataFrame([(first,)] * 30, "text string"))
    monkeypatch.setattr(markov_model, "STARTING_ROWS", 20)  # fewer than the copies of one text
    counts = markov_model.count_words(seen)
    scored = markov_model.score(seen.withColumn("doc_id", F.lit(1)), markov_model.train(seen, counts), counts)
    gain = scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).head()[0]
    assert gain > 0.25  # a text uses one half of the words; knowing which is worth log10(2)


def test_held_out_rows_follow_the_crc_of_the_id(docs):
    for r in docs.select("doc_id", toxicity.held_out().alias("a"), markov_model.held_out().alias("b")).collect():
        crc = zlib.crc32(str(r.doc_id).encode())
        assert (r.a, r.b) == (crc % 4 == 2, crc % 10 == 0)
