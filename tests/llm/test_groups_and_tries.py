"""SimHash groups, spelling variants and conversation tries against direct computations.
Texts, misspellings and conversations are made up for the tests."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from logcounts.llm import simhash_groups as sim
from logcounts.llm import spelling
from logcounts.llm.conversation_trie import conversation_trie

LONG = " ".join(f"w{i % 97}x{i % 13}" for i in range(3000))


def components(ids, linked):
    group = {i: i for i in ids}
    for a, b in combinations(ids, 2):
        if linked(a, b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


# ------------------------------------------------------------------ SimHash groups


def slow_fingerprint(text, size=4):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_segments_two_bits_apart_share_a_codeword():
    draw = np.random.default_rng(1)
    words = draw.integers(0, 1 << 23, 2000)
    for flips in ([], [3], [0, 22], [7, 8]):
        other = words ^ sum(1 << b for b in flips)
        (a, a_counts), (b, b_counts) = sim.codewords_near(words), sim.codewords_near(other)
        for x, xc, y, yc in zip(a, a_counts, b, b_counts):
            assert set(x[xc]) & set(y[yc])


def test_all_pairs_up_to_four_bits_apart_meet_in_the_index():
    draw = random.Random(2)
    for _ in range(3000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 4):
            b ^= 1 << bit
        prints = np.array([a, b], np.uint64).astype(np.int64)
        keys, owners = sim.index_keys(prints)
        assert set(keys[owners == prints[0]]) & set(keys[owners == prints[1]])


@pytest.mark.parametrize("most_compared", [4096, 3])
def test_simhash_groups(spark, most_compared):
    draw = random.Random(3)
    base = LONG.split()[:260]
    texts = [None, "", " \n", "one", "ONE", "one two", "\tone  two\r\n", "odd 　 \x85\x1c漢😀 é a b", LONG, LONG.upper()]
    for _ in range(40):  # copies with a few words changed, whose fingerprints differ in few bits
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(5)}"
        texts.append(" ".join(words))
    rows = [(i + 5, t, "clash") for i, t in enumerate(texts)] + [(None, "one", "x"), (None, "no id", "x"), (5, "two", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string").repartition(5)
    found = sim.simhash_groups(docs, most_compared=most_compared).collect()
    prints = [slow_fingerprint(t or "") for _, t, _ in rows]
    assert len(set(prints)) > 20
    group = components(range(len(rows)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    lowest = {g: min((rows[i][0] for i in group if group[i] == g and rows[i][0] is not None), default=None)
              for g in set(group.values())}
    want = [(rows[i][0], f"{prints[i]:016x}", lowest[g]) for i, g in group.items()]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


# ------------------------------------------------------------------ spelling variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abeÉ") for _ in range(draw.choice([4, 5, 6, 7]))) for _ in range(900)]
    words += ["running", "runing", "Running", "runningg", "ruming"]
    texts = [" ".join(draw.choices(words, [i ** 3 for i in range(len(words))], k=700)) for _ in range(20)]
    texts += ["running-Running9RUNNING runing runing,runing!", None, "", "õ" * 400 + " x " * 3, "õ" * 400, "õ" * 400 + "漢"]
    rows = [(t, 1) for t in texts]
    counts = Counter(w for t in texts for w in spelling.WORD.findall(spelling.fold(t or "")))
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    want = {}
    for w, n in known.items():
        others = sorted((-known[o], o) for o in known if near(w, o))
        form = others[0] if others and -others[0][0] >= 2 * n else None
        want[w] = (form and form[1], n, len(others), form and -form[0])
    assert sum(1 for w in want.values() if w[0]) > 30
    docs = spark.createDataFrame(rows, "text string, n int")
    for cell_words in (30_000, 40):  # one cell per length, and many that words visit
        monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
        found = spelling.spelling_variants(docs).collect()
        assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == want
        assert len(found) == len(want)
        for r in found:
            root = r.word
            while want[root][0]:
                root = want[root][0]
            assert r.root == root
    assert spelling.spelling_variants(docs.where("n > 1")).count() == 0


# ------------------------------------------------------------------ conversation tries


def slow_trie(rebuilt):
    """Nodes of the trie over ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    nodes = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(path))
        nodes.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


def test_conversation_trie(spark):
    draw = random.Random(5)
    turns, branches = [], []
    for conv in [*range(60), 1000, 7_000_000_000]:
        for turn in range(draw.randrange(1, 7)):
            said = draw.choice(["yes", "no", "é漢", None])
            turns.append((conv, draw.choice([turn, turn, None]) if turn == 0 else turn, draw.choice(["user", None]), said, "x"))
        if conv % 3:
            branches.append((conv, draw.choice([0, 1, conv, 5000, None]), draw.choice([0, 2, 3, 9, None])))
    turns += [(None, 0, "user", "nobody", "x"), turns[0], turns[0]]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(7)
    plan = spark.createDataFrame(branches, "conv_id bigint, base_id bigint, head_turns int")
    own = {}
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None),
                                            key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    plan_of = {conv: (base, head or 0) for conv, base, head in branches}
    for conv, said in own.items():
        base, head = plan_of.get(conv, (None, 0))
        rebuilt[conv] = own.get(base, [])[:head] + said[head:]
    found = sorted(map(tuple, conversation_trie(table, plan).collect()), key=repr)
    assert found == slow_trie(rebuilt)
    assert any(not turns for turns in rebuilt.values())
    assert conversation_trie(table.where("depth = 'none'"), plan).count() == 0


def test_long_and_repeated_conversations(spark):
    turns = [(conv, turn, "user", "same") for conv in range(3) for turn in range(25_000 if conv else 3)]
    found = conversation_trie(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"),
                              spark.createDataFrame([], "conv_id int, base_id int, head_turns int")).collect()
    assert len(found) == 25_001
    root = next(r for r in found if r.depth == 0)
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (3, 1, 4 * (25_000 + 3))
