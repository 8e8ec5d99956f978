"""Corpus operators against direct computations on small documents made up for the tests,
with null, empty and repeated texts, rows that share an id, and rows without one."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from logcounts.llm import near_duplicates, secret_scan, suffix_tree_lm, texts
from logcounts.llm.byte_bpe import SPLIT_PATTERN, Encoder, encode_documents, rank_path, read_ranks
from logcounts.llm.components import connected_components
from logcounts.llm.contamination import contaminated_documents
from logcounts.llm.fingerprints import fingerprint_edits
from logcounts.llm.language import identify_languages
from logcounts.llm.licenses import scan_licenses
from logcounts.llm.near_duplicates import near_duplicate_groups
from logcounts.llm.quality import score_quality
from logcounts.llm.secret_scan import scan_secrets
from logcounts.llm.suffix_tree_lm import score_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, score int, id int"
LONG = " ".join(f"w{i % 97}x{i % 13}" for i in range(400))
TEXTS = [
    LONG, LONG, LONG.replace("w5x5", "changed", 1), LONG.upper(), None, "", " \t\n", "one", "one two", "One  TWO\n",
    "a b c d e f g h i j k l", "\x00\x1c odd 　 \x85 bytes é漢😀", "Released under the MIT License.",
    "x " + LONG[:700] + " tail " * 30, "Le chat et la souris. " * 9, "The cat and the mouse. " * 9,
]


def table(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, "en" if t and "The" in t else "fr" if t else None, "s", 0, "clash", 1, 2)
                                  for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, list(enumerate(TEXTS))).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


OPERATORS = {
    "fingerprints": lambda docs: fingerprint_edits(docs),
    "contamination": lambda docs: contaminated_documents(docs, docs.selectExpr("doc_id AS item_id", "text")),
    "near duplicates": near_duplicate_groups,
    "secrets": scan_secrets,
    "licences": scan_licenses,
    "tokens": lambda docs: encode_documents(docs, rank_path()),
    "language model": score_documents,
    "languages": identify_languages,
    "quality": lambda docs: score_quality(docs, docs.selectExpr("doc_id", "1 AS quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, name):
    run = OPERATORS[name]
    assert run(table(spark, []).where("doc_id > 0")).count() == 0
    rows = [(None, None), (None, "no id"), (7, "same id"), (7, "same id"), (8, None)]
    found = run(table(spark, rows)).select("doc_id").collect()
    assert len(found) == (3 if name == "contamination" else 5)  # which judges rows by id


def test_fingerprints_of_edited_texts(docs):
    found = by_id(fingerprint_edits(docs))
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert 0.9 < found[1].near_next < 1 and found[10].near_next == 0


def word_list(text, pattern=rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").encode().lower())


def test_contamination_matches_a_direct_search(spark, docs):
    items = [(3, " ".join(LONG.split()[20:45])), (20, "One two!"), (4, "a B c d e f g h i j k"), (5, None), (6, "--"),
             (None, "mit license")]
    found = by_id(contaminated_documents(docs, spark.createDataFrame(items, "item_id bigint, text string")))
    for i, text in enumerate(TEXTS):
        words, hit, hit_items = word_list(text), set(), set()
        for item, passage in items:
            wanted = word_list(passage)
            size = min(10, len(wanted))
            for a, b in itertools.product(range(len(wanted) - size + 1 if size else 0), range(len(words) - size + 1)):
                if words[b:b + size] == wanted[a:a + size]:
                    hit.update(range(b, b + size))
                    hit_items.add(item)
        listed = ",".join(sorted(str(x) for x in hit_items - {None}))
        assert tuple(found[i])[1:] == (len(words), len(hit), len(hit_items - {None}),
                                       hashlib.sha256(listed.encode()).hexdigest(), bool(hit)), i


def groups_of(rows, percent=85):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, j in itertools.combinations(sets, 2):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("unit_shingles", [near_duplicates.UNIT_SHINGLES, 300])
def test_near_duplicates_match_all_pairs(spark, unit_shingles):
    random = np.random.default_rng(3)
    words = LONG.split()
    rows = list(enumerate(TEXTS))
    for i in range(40):  # edits of edits, so that some are linked only through others
        words = list(words) if i % 8 else LONG.split()
        words[random.integers(len(words))] = f"new{i}"
        words[random.integers(len(words))] = f"other{i}"
        rows.append((100 + i, " ".join(words)))
    found = by_id(near_duplicate_groups(table(spark, rows), unit_shingles=unit_shingles))
    assert {i: tuple(r)[1:] for i, r in found.items()} == groups_of(rows)


def test_index_holds_every_pair_within_the_distance():
    random = np.random.default_rng(1)
    size = near_duplicates.CHUNKS * near_duplicates.CHUNK_SIZE
    for _ in range(200):
        a = random.integers(0, 2**11, size)
        b = a.copy()
        b[random.choice(size, 2 * near_duplicates.CHUNKS - 1, replace=False)] += 1
        differing = (a != b).reshape(near_duplicates.CHUNKS, -1).sum(axis=1)
        assert differing.min() <= 1


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}


def test_secrets_known_and_random(spark):
    # Credentials made up for this test.
    random = np.random.default_rng(5)
    letters = secret_scan.ENCODINGS["base64"][:62]
    keys = ["".join(random.choice(list(letters), 40)) for _ in range(60)]
    rows = [(i, f"log é {key} end") for i, key in enumerate(keys)]
    rows += [(100, 'PassWord = "hunter22" and token: abc, AKIA' + "A1" * 9), (101, "f0" * 13 + " " + "f" * 23), (102, "Token"),
             (103, "http://example.com/a-long-path-of-words/2024/and-more-words and 12345678901234567890123")]
    found = by_id(scan_secrets(table(spark, rows), keep=["doc_id"], clean_text="clean"))
    assert found[100].spans == "assign:0:20,access:38:60" and found[100].clean == 'PassWord = "[secret]" and token: abc, [secret]'
    assert (found[100].n_assign, found[100].n_access, found[100].n_hex) == (1, 1, 0)
    assert found[101].spans == "hex:0:26" and found[102].spans == found[103].spans == ""
    assert sum(found[i].spans == "random:6:46" for i in range(60)) >= 50
    assert found[100].base_sha256 == hashlib.sha256(found[100].spans.encode()).hexdigest()


def test_random_secrets_behind_names_and_in_paths(spark):
    # Credentials made up for this test.
    random = np.random.default_rng(6)
    letters = list(secret_scan.ENCODINGS["base64"][:62])
    forms = ["AWS_SECRET_ACCESS_KEY={}", "see http://a.example/get?sig={}&x=1", "http://a.example/old-files/my_list/{}/x"]
    keys = ["".join(random.choice(letters, 40)) for _ in range(180)]
    rows = [(i, forms[i % 3].format(key)) for i, key in enumerate(keys)]
    found = by_id(scan_secrets(table(spark, rows), keep=["doc_id"], clean_text="clean"))
    for form in range(3):
        assert sum(keys[i] not in found[i].clean for i in range(form, 180, 3)) >= 50


def test_copies_of_one_token_leave_the_cut(spark):
    # Credentials made up for this test.
    random = np.random.default_rng(7)
    letters = list(secret_scan.ENCODINGS["base64"][:62])
    keys = ["".join(random.choice(letters, 40)) for _ in range(160)]
    copied = next(k for k in keys[60:] if 0.45 < secret_scan.randomness(k, "base64") < 0.5)
    rows = list(enumerate(keys[:60])) + [(i, copied) for i in range(100, 3100)]
    found = by_id(scan_secrets(table(spark, rows)))
    assert sum(found[i].spans == "random:0:40" for i in range(60)) >= 50


def test_licences_named_and_quoted(spark):
    rows = [(1, "MIT license; the (Apache) License and mit\nLicense"), (2, "x " * 50 + "Permission is hereby granted, free of "
            "charge, to any person obtaining a copy of this Software and associated documentation files (the"),
            (3, "Permission is granted to any person to read this free of charge"), (4, "general public"),
            (5, "Licensed under CC BY-SA 4.0"), (6, None)]
    found = by_id(scan_licenses(table(spark, rows)))
    assert tuple(found[1])[1:] == (8, 3, 0, 6, "apache,mit", "apache,mit", 1.0)
    assert found[2].labels == "mit" and found[2].n_base == 0 and found[2].first_word is None and found[2].score > 0.99
    assert found[3].labels == found[4].labels == found[6].labels == "" and found[5].labels == "cc-by-sa"


@pytest.fixture(scope="module")
def ranks():
    with open(rank_path(), encoding="ascii") as f:
        return read_ranks(f.read())


def test_tokens_match_the_tokenizer_library(docs, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(encode_documents(docs, rank_path()))
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i].ids == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_appended_text_keeps_earlier_prefixes(ranks):
    encoder = Encoder(ranks)
    start = encoder.last_tokens(b" thering")
    assert encoder.last_tokens(b" theringsworth", start) == encoder.last_tokens(b" theringsworth")
    assert encoder.last_tokens(b" thermal", start[:5]) == encoder.last_tokens(b" thermal")


def test_all_pieces_of_a_column_are_encoded_together(ranks):
    draw = random.Random(1)
    # Made-up words of every length, some longer than the pieces that are worked on together.
    words = ["".join(draw.choices("aeinrst'é1 \n-", k=draw.randrange(1, 60))) for _ in range(3000)]
    column = ["x" * 500 + " y", None, "", *map(" ".join, zip(*[iter(words)] * 10)), "\x1c\x85  's 'street\t\t'll"]
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = Encoder(ranks)
    ids, bounds = encoder.encode(pa.array(column))
    data, ends = encoder.decode(ids, bounds)
    for i, text in enumerate(column):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode_ordinary(text or "")
        assert data[ends[i]:ends[i + 1]].tobytes() == (text or "").encode()


def test_word_model_and_suffix_tree_scores(docs):
    found = by_id(score_documents(docs))
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(TEXTS)}
    train = [w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t]
    for i, words in tokens.items():
        base = sum(np.log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in train for w in words))
        assert found[i].train_tokens == len(train) and found[i].base_score == pytest.approx(base)
        assert found[i].score < 0 and found[i].score == found[{1: 0, 3: 0, 5: 4, 6: 4, 9: 8}.get(i, i)].score


def test_longest_kept_suffix_scores_each_symbol(spark):
    import pyarrow as pa
    data, offsets = texts.flat(pa.array(["abracadabra  abracadabra ", "", " banana"]))
    stream, begins, ends = suffix_tree_lm.symbols(data, offsets)
    assert [bytes(stream[a:b]) for a, b in zip(begins, ends)] == [b"abracadabra abracadabra", b"", b"banana"]
    grams = texts.pack_bytes(stream, suffix_tree_lm.DEPTH + 1).astype(np.int64).tolist()
    counts = spark.createDataFrame([(g, grams.count(g)) for g in set(grams)], "value bigint, n bigint")
    tree = suffix_tree_lm.learn_suffix_tree(counts)
    assert np.allclose((10.0 ** tree.log10).sum(axis=1), 1, atol=1e-4)
    scores = tree.score(stream)
    nowhere = len(tree.children) - 1
    for at in range(suffix_tree_lm.DEPTH, len(stream)):
        node = 0
        for back in range(1, suffix_tree_lm.DEPTH + 1):
            step = tree.children[node][stream[at - back]]
            if step == nowhere:
                break
            node = step
        assert scores[at - suffix_tree_lm.DEPTH] == tree.log10[tree.state[node]][stream[at]]


def test_rare_contexts_are_kept_and_joined(spark, docs):
    often, rare = int.from_bytes(b"aaaaa"), int.from_bytes(b"wxyzq")
    counts = spark.createDataFrame([(often, 10_000_000), (rare, 100)], "value bigint, n bigint")
    tree = suffix_tree_lm.learn_suffix_tree(counts)
    assert tree.score(np.frombuffer(b"wxyzq", np.uint8))[0] > np.log10(0.95)
    whole, parts = by_id(score_documents(docs)), by_id(score_documents(docs, frequent_contexts=40))
    assert all(parts[i].score == pytest.approx(whole[i].score, rel=1e-5) for i in whole)


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    languages = identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (languages.lang == languages.lang_pred).mean() > 0.97
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    quality = score_quality(documents, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (quality.quality == quality.predicted).mean() > 0.93


def test_texts_without_letters_have_no_language(docs):
    found = by_id(identify_languages(docs))
    assert {found[i].lang_pred for i in (4, 5, 6)} == {"und"} and found[14].lang_pred == "fr"
