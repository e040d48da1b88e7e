"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedlake.jobs import read_table
from feedlake.llm import corpus_jobs as jobs
from feedlake.llm.decontamination import benchmark_passages
from feedlake.llm.jaccard_join import band_edges, id_marks, set_signatures, similar_groups, with_marks
from feedlake.llm.line_templates import drop_repeated_lines
from feedlake.llm.personal_data import KINDS, base_spans, find_personal_data, luhn
from feedlake.llm.piece_coding import decode_pieces, encode_pieces
from feedlake.llm.quality_rules import judge_quality, kneser_ney, log_probabilities
from feedlake.llm.repeated_passages import deep_shallow_sort, remove_repeated_passages
from feedlake.llm.token_files import read_token_files, write_token_files
from feedlake.llm.toxicity import score_toxicity, text_scores, train
from feedlake.llm.language_id import has_letter, identify_languages
from feedlake.llm.words import flat
from tests.conftest import data_dir

PROSE = " ".join(f"word{k} and" for k in range(60))
# Made-up rows: nulls in each column, no text, blanks only, repeated rows and ids, a very long text, signs.
ODD = [
    (1, PROSE, "en"), (1, PROSE, "en"), (2, PROSE + " end", None), (3, None, "en"), (None, PROSE, "en"), (4, "", None), (5, " \n\t ", "en"),
    (6, "x" * 200_000, "en"), (7, "a ▁b é 漢字\x00 \n\n  c", "fr"), (8, "one two", "fr"), (8, "other text", "fr"), (9, "long words " * 20_000, "en"),
]


@pytest.fixture(scope="module")
def odd(spark):
    # Extra columns whose names the operators use themselves.
    rows = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return rows.withColumns({"id": F.lit("x"), "key": F.lit(1), "component": F.lit(2), "n_lines": F.lit("n"), "ids": F.lit(0)})


@pytest.fixture(scope="module")
def small(spark):
    return read_table(spark, data_dir("sf0.001"), "documents")


def piece_file() -> str:
    return jobs.tokenizer_file("piece_bpe_32k.model")


def operators(spark, tmp):
    def token_files(docs):
        path = f"{tmp}/tokens-{docs.count()}"
        write_token_files(docs, path, jobs.tokenizer_file("byte_bpe_50k.json"))
        return read_token_files(spark, path)

    benchmark = spark.createDataFrame([(1, "long words long words long words"), (2, None), (3, ""), (None, "one two")], "item_id long, text string")
    return {
        "groups": similar_groups, "pieces": lambda d: encode_pieces(d, piece_file(), giant=50_000), "personal": find_personal_data, "tokens": token_files,
        "leaks": lambda d: benchmark_passages(d, benchmark), "lines": drop_repeated_lines, "languages": lambda d: identify_languages(d, d),
        "toxic": lambda d: score_toxicity(d, d.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))), "passages": remove_repeated_passages, "quality": judge_quality,
    }


def test_odd_rows_and_empty_tables(spark, odd, tmp_path):
    for name, operator in operators(spark, tmp_path).items():
        rows = operator(odd).collect()
        assert name == "leaks" or len(rows) == len(ODD), name
        assert operator(odd.where("false")).count() == 0, name
    leaks = {(r.doc_id, r.item_id) for r in operators(spark, tmp_path)["leaks"](odd).collect()}
    assert leaks == {(9, 1), (8, None)}
    quality = [r for r in judge_quality(odd).collect() if r.doc_id in (3, 4, 5)]
    assert all(r.n_words == 0 and r.base_failed and not r.kept for r in quality)


def test_similar_groups_match_all_pairs(spark, small):
    rows = [(r.doc_id, r.text) for r in small.collect()]
    rng = np.random.default_rng(2)
    for k in range(60):  # near copies around the threshold, and copies of copies
        words = rows[int(rng.integers(len(rows)))][1].split(" ")
        for at in rng.integers(0, len(words), 1 + len(words) // 40):
            words[at] = f"w{rng.integers(10**6)}"
        rows.append((10_000 + k, " ".join(words)))
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, shingle_words=4, percent=85).collect()}
    assert got == {key: (len(sets[key]), find(key)) for key in keys}


def test_sets_within_the_bound_share_a_signature():
    rng, edges = np.random.default_rng(1), band_edges(80)
    for size in [1, 2, 3, 5, 8, 13, 20, 40, 90, 300, 2000] * 20:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        changed = size * 20 // 180  # of both sets: just within 80 %
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64) * np.uint64(2)]))
        assert len(np.intersect1d(set_signatures(a, edges, 80), set_signatures(b, edges, 80)))


def test_unrelated_sets_rarely_share_a_signature():
    rng, edges = np.random.default_rng(3), band_edges(80)
    for size in (60, 500, 2000):
        signed = [np.unique(set_signatures(np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)), edges, 80)) for _ in range(200)]
        _, sharing = np.unique(np.concatenate(signed), return_counts=True)
        assert (sharing * (sharing - 1) // 2).sum() < 100  # of 19,900 pairs


def test_marks_split_a_table(spark, odd):
    marks = id_marks(spark.createDataFrame([(1,), (8,), (-5,)], "id long"))
    found = with_marks(odd, marks, "doc_id")
    assert found.columns == odd.columns and sorted(r.doc_id for r in found.collect()) == [1, 1, 8, 8]
    others = with_marks(odd, marks, "doc_id", marked=False)
    assert found.count() + others.count() == odd.count() and not others.where("doc_id in (1, 8)").count()


def test_pieces_are_those_of_the_library(spark, odd):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file())
    docs = read_table(spark, data_dir("sf0.01"), "documents").where("text is not null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    # Documents in chunks of a few words, of a page, and whole.
    for giant, chunk in ((10**9, 10**9), (5000, 1000), (0, 300)):
        found = encode_pieces(docs, piece_file(), giant=giant, chunk=chunk).collect()
        assert len(found) == len(texts) and all(r.round_trip and r.ids == model.encode(texts[r.doc_id]) for r in found)
    back = decode_pieces(encode_pieces(odd, piece_file(), giant=50_000), piece_file())
    assert sorted((r.doc_id or 0, r.text) for r in back.collect()) == sorted((r[0] or 0, r[1] or "") for r in ODD)


def test_chunks_of_texts_without_words_give_the_same_pieces(spark):
    rng = np.random.default_rng(3)
    # Made-up texts: long runs of one character, letters without spaces, several scripts, characters without a piece.
    texts = [" " * 70_000, "x" * 5001, "-=" * 3000, "a" + " " * 999 + "b", *("".join(rng.choice(list(signs), 4000)) for signs in ("etaoinshr", "ab  ", "漢字のと人𓀀", "é\n\t 0=*", "the  ▁"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = encode_pieces(docs, piece_file(), giant=10**9).collect()
    for chunk in (7, 1000):
        rows = docs.where(F.length("text") < 5000 if chunk < 1000 else F.lit(True))
        cut = {r.doc_id: r for r in encode_pieces(rows, piece_file(), giant=0, chunk=chunk).collect()}
        assert all(cut[r.doc_id] == r and r.round_trip for r in whole if r.doc_id in cut)


def test_patterns_match_their_definitions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = np.random.default_rng(6)
    for _ in range(20_000):
        text = "".join(rng.choice(list("ab1234567890..@@+- ()5"), rng.integers(5, 60)))
        assert base_spans(text) == [(k, *m.span()) for k in KINDS for m in re.finditer(patterns[k], text) if valid(k, m[0])]


def test_field_finds_what_the_patterns_miss(spark):
    # Made-up contacts.
    rows = [(k, f"call +1 ({200 + k}) 555-{1000 + k} or write me{k}@mail.example.com now") for k in range(200)] + [(900, "call (321) 555-1234 now")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900].n_phone == 0 and got[900].spans == "phone:5:19"
    assert got[7].n_email == got[7].n_phone == 1


def test_field_finds_spelled_addresses_and_long_lists(spark):
    # Made-up contacts.
    rows = [(k, f"call +1 ({200 + k}) 555-{1000 + k} now or write me{k}.doe@mail.example.com now") for k in range(400)]
    numbers = [f"({200 + k}) 555-{1000 + k}" for k in range(100)]
    rows += [(900, "write jane.doe at mail.example.com now"), (901, "\n".join(numbers))]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900] == "email:6:34"
    assert got[901] == ",".join(f"phone:{15 * k}:{15 * k + 14}" for k in range(100))


def test_token_files_hold_the_tokenizers_ids(spark, small, tmp_path):
    from tokenizers import Tokenizer

    file = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    write_token_files(small, f"{tmp_path}/tokens", file)
    stored = read_token_files(spark, f"{tmp_path}/tokens")
    got = {r.doc_id: (r.start, r.ids) for r in stored.collect()}
    digests = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_digests(stored).collect()}
    for r in small.orderBy("doc_id").collect():
        ids = tokenizer.encode(r.text, add_special_tokens=False).ids + [2]
        assert got[r.doc_id] == (start, ids)
        assert digests[r.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_benchmark_passages(spark, small):
    benchmark = read_table(spark, data_dir("sf0.001"), "benchmark")
    items = benchmark.collect()
    leaked = small.limit(20).withColumn("text", F.concat(F.lit("Before it. "), F.lit(items[3].text), F.lit(" after it."))).withColumn("doc_id", F.col("doc_id") + 10**6)
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(small.unionByName(leaked), benchmark).collect()}
    held = {(r.doc_id, i.item_id) for r in small.collect() for i in items if i.text in r.text}
    assert held <= got
    assert {(r.doc_id, items[3].item_id) for r in leaked.collect()} <= got


def test_lines_of_recurring_templates_go(spark):
    # Line 2 recurs with changing fields; the last 30 documents are copies of one.
    rows = [(k, f"Text {k}a of its own here\nPage {k} of 90 printed\nMore {k} b text") for k in range(40)] + [(100 + k, "A copied line\nsecond copied line") for k in range(30)]
    rows = [(k, t.replace("Text", f"T{chr(97 + k % 26)}xt{'x' * (k // 26)}").replace("More", f"M{chr(97 + k % 26)}re{'e' * (k // 26)}")) for k, t in rows]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), alike=0.9).collect()}
    assert "Page" not in got[3].text
    assert got[101].text == "A copied line\nsecond copied line" and got[101].n_dropped == 0


def test_texts_shorter_than_the_item_are_found(spark):
    # A made-up item, of which the last words are missing.
    words = " ".join(own_line(k) for k in range(10)).split(" ")
    docs = spark.createDataFrame([(1, " ".join(words[:-5])), (2, " ".join(words[:20]))], "doc_id long, text string")
    got = benchmark_passages(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.n_words) for r in got] == [(1, 7, 0, 55)]


def own_line(k: int) -> str:
    """A made-up line that no other document has."""
    return " ".join(hashlib.md5(f"{k} {j}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for j in range(6))


def without_repeated_lines(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()]


def test_inner_lines_of_a_fixed_block_go(spark):
    # Made-up footers, and lines between blank ones.
    block = "All rights reserved\nTerms of use apply here\nPrinted with care by us"
    texts = [f"{own_line(k)}\n\nRead more below\n\n{own_line(k + 1000)}\n{block}" for k in range(30)]
    assert without_repeated_lines(spark, texts) == [f"{own_line(k)}\n\n\n{own_line(k + 1000)}" for k in range(30)]


def test_long_notices_go(spark):
    notice = " ".join(f"{a}{b}" for a in ("this", "message", "may", "hold", "private", "words") for b in "abcdefghij")
    assert without_repeated_lines(spark, [f"{own_line(k)}\n{notice}" for k in range(30)]) == [own_line(k) for k in range(30)]


def test_second_template_of_a_leaf_goes(spark):
    # Made-up credits, whose names are words.
    names = [own_line(k).split(" ")[0] for k in range(30)]
    texts = [f"{own_line(k)}\nThis story was first printed in the morning paper" for k in range(30)]
    texts += [f"{own_line(100 + k)}\nThis story was written at home by {name} alone" for k, name in enumerate(names)]
    assert without_repeated_lines(spark, texts) == [own_line(k) for k in (*range(30), *range(100, 130))]


def test_lines_of_changed_copies_stay(spark):
    # Made-up copies of one document, each with a word changed in one of its three lines.
    texts = []
    for k in range(90):
        lines = [" ".join(own_line(5000 + 10 * n + j) for j in range(5)).split(" ") for n in range(3)]
        lines[k % 3][k // 3] = f"other{chr(97 + k % 26)}{chr(97 + k // 26)}"
        texts.append("\n".join(" ".join(line) for line in lines))
    assert without_repeated_lines(spark, texts) == texts


def test_strings_sort_as_python_sorts_them():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[1000:1200] = data[1500:1700] = data[100:300]
    data[1600] = 120
    order, rank = deep_shallow_sort(data, np.arange(2900), 100)
    strings = [data.tobytes()[i : i + 100] for i in order]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (rank[1:] == rank[:-1]).tolist()


def test_repeated_passages_match_brute_force(spark, small):
    extra = spark.createDataFrame([(-5, "ab" * 300), (-4, None), (-3, "ab" * 80 + "x"), (-2, "")], "doc_id long, text string")
    docs = small.unionByName(extra, allowMissingColumns=True)
    seen, expected = set(), {}
    for key, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[key] = len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()
    got = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


def test_quality_counts_and_model(spark, small):
    got = {r.doc_id: r for r in judge_quality(small).collect()}
    for r in small.collect():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", r.text), [x for x in r.text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {x for x, n in Counter(runs).items() if n > 1}
        repeated = {k + j for k, x in enumerate(runs) if x in twice for j in range(3)}
        q = got[r.doc_id]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)), len(repeated))
    grams, counts = np.unique(np.random.default_rng(1).integers(0, 32**4, 5000), return_counts=True)
    table = np.exp(log_probabilities(kneser_ney(grams, counts)))
    assert np.allclose(table.reshape(-1, 32).sum(1), 1, atol=1e-4)


def test_numerals_are_no_letters():
    assert not any(map(has_letter, (None, "", "½ ² Ⅷ", "12 _ 3!", "٣")))
    assert all(map(has_letter, ("½ a", "é", "漢", "Ⅷ ж")))


def test_toxicity_learns_beside_frequent_ngrams():
    # Made-up texts: one n-gram fills them all, and an insult marks every third one.
    texts = [f"{'ab' * 2000} plain{k} words{k} here{k} " + ("you total moron" if k % 3 == 0 else "you kind person") for k in range(600)]
    toxic = np.array([k % 3 == 0 for k in range(600)]).astype(int)
    worth, bias = train(texts, toxic)
    scores = text_scores(*flat(pa.array(texts)), worth) + bias
    assert np.isfinite(scores).all() and scores[toxic == 1].min() > scores[toxic == 0].max()


def test_models_hold_out(spark):
    where = data_dir("sf0.1")
    docs, labels = read_table(spark, where, "documents"), read_table(spark, where, "labels")
    named = jobs.languages(spark, where).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    toxic = jobs.toxic_scores(spark, where).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    shares = {r.toxic: r.share for r in toxic}
    assert shares[1] > 0.85 and shares[0] < 0.02
