import math
from collections import Counter, defaultdict

import pytest

from logcounts.operators import lines as ln
from logcounts.plans import activity


@pytest.fixture(scope="module")
def landed_lines(spark, sf0001):
    records = {(r.topic, r.part_no, r.msg_offset): r
               for r in spark.read.parquet(f"{sf0001}/topic_messages.parquet").where("msg_value IS NOT NULL").collect()}
    lines = [(r.topic, [w for w in line.split(" ") if w], r.appended_ts) for r in records.values()
             for line in bytes(r.msg_value).decode("utf-8", "replace").split("\n")]
    return [line for line in lines if line[1]]


def direct_templates(lines):
    """Split each group of lines by its next word, one word after the other."""
    found = defaultdict(list)

    def grow(group, template):
        at = len(template)
        if at == len(group[0][1]):
            found[group[0][0], " ".join(template)] += [line[2] for line in group]
            return
        counts, branches = Counter(line[1][at] for line in group), defaultdict(list)
        for line in group:
            n = counts[line[1][at]]
            branches[line[1][at] if n >= 10 and 10 * n >= len(group) else "<*>"].append(line)
        for word, branch in branches.items():
            grow(branch, template + [word])

    groups = defaultdict(list)
    for line in lines:
        groups[line[0], len(line[1])].append(line)
    for group in groups.values():
        grow(group, [])
    return {key: (len(times), min(times), max(times)) for key, times in found.items()}


def direct_pairs(lines):
    total, held, both = len(lines), Counter(), Counter()
    for _, words, _ in lines:
        held.update(set(words))
    for _, words, _ in lines:
        words = sorted(w for w in set(words) if held[w] >= 10)
        both.update((a, b) for i, a in enumerate(words) for b in words[i + 1:])
    found = {}
    for (x, y), ab in both.items():
        a, b = held[x], held[y]
        cells = [(ab, a * b), (a - ab, a * (total - b)), (b - ab, (total - a) * b),
                 (total - a - b + ab, (total - a) * (total - b))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if ab >= 10 and ab * total > a * b and score >= 10.83:
            found[x, y] = (ab, pytest.approx(score))
    return found


def test_templates_as_by_direct_search(spark, sf0001, landed_lines):
    got = {(r.topic, r.template): (r.lines, r.first_seen, r.last_seen)
           for r in activity.log_templates(spark, sf0001).collect()}
    assert len(got) > 10 and got == direct_templates(landed_lines)


def test_word_pairs_as_by_direct_count(spark, sf0001, landed_lines):
    got = {(r.word_a, r.word_b): (r.lines, r.score) for r in activity.words_together(spark, sf0001).collect()}
    assert len(got) > 10 and got == direct_pairs(landed_lines)


def test_templates_of_odd_lines(spark):
    # Lines made up for this test: one frequent message, a literal "<*>", rare lines, a long line, none.
    texts = [f"user u{i} left" for i in range(30)] + ["user <*> left"] * 12 + ["only once"] + ["x " * 3000] * 11
    texts += ["", "   ", None]
    lines = spark.createDataFrame([("t", None if t is None else t.encode()) for t in texts], "topic string, msg_value binary").selectExpr(
        "topic", "msg_value", "TIMESTAMP '2026-03-02 00:00:00' AS appended_ts")
    split = lines.select("topic", "appended_ts", ln.F.explode(ln.line_words()).alias("words"))
    got = {r.template: r.lines for r in ln.templates(split).collect()}
    assert got == {"user <*> left": 42, "<*> <*>": 1, " ".join(["x"] * 3000): 11}
    assert ln.templates(split.limit(0)).count() == 0
    assert ln.words_together(split.limit(0)).count() == 0


def test_settled_lines_are_read_no_more(spark, monkeypatch):
    # Lines made up for this test; only "job" and the topic without a name need a second look.
    texts = [("t", ["job", f"j{i}"]) for i in range(30)] + [(None, ["job", f"j{i}"]) for i in range(30)] + [("t", ["rare", "x", "y"])]
    lines = spark.createDataFrame(texts, "topic string, words array<string>").selectExpr(
        "*", "TIMESTAMP '2026-03-02 00:00:00' AS appended_ts")
    written, stored = [], ln.stored

    def counted(df, name):
        found = stored(df, name)
        written.append(found.count() if {"words", "rest"} & set(found.columns) else 0)
        return found

    monkeypatch.setattr(ln, "stored", counted)
    got = {(r.topic, r.template): r.lines for r in ln.templates(lines).collect()}
    assert got == {("t", "job <*>"): 30, (None, "job <*>"): 30, ("t", "<*> <*> <*>"): 1}
    assert sum(written) == 61 + 60
