"""Conversation repair, periodic runs and secret scans, against plain Python over
small rows.  All chats and credentials here are made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from healthlens.llm import chat_repair, secrets
from healthlens.llm.word_runs import word_runs

GOOD = re.compile("(s?(ua)+)?")


def _every_repair(rows, inserts=2):
    """(cost, edits) of every repair with few insertions whose roles are in order."""
    options = {"K": 0, "D": 2, "u": 1, "a": 1}
    for edits in itertools.product(options, repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, (_, f) in zip(edits, rows)):
            continue
        cost = sum(options[e] + 5 * (e != "D" and f == "truncated") for e, (_, f) in zip(edits, rows))
        said = [("K", r) if e == "K" else ("D", "") if e == "D" else ("R", e) for e, (r, _) in zip(edits, rows)]
        for n in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                for new in itertools.product("ua", repeat=n):
                    line = list(said)
                    for place, role in sorted(zip(places, new), reverse=True):
                        line.insert(place, ("I", role))
                    if GOOD.fullmatch("".join(r for _, r in line)):
                        yield cost + 5 * n, "".join(e for e, _ in line)


def test_cheapest_repair_among_all():
    draw = random.Random(2)
    for _ in range(60):
        rows = [(draw.choice("suat"), draw.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 4))]
        assert chat_repair.cheapest_repair(rows) == min(_every_repair(rows))


def test_long_conversations_do_not_depend_on_blocks(monkeypatch):
    draw = random.Random(4)
    rows = [(draw.choice("ssuuuaaat"), draw.choice([None, None, None, "blank", "truncated"])) for _ in range(300)]
    found = set()
    for block in (1, 7, 32, 1000):
        monkeypatch.setattr(chat_repair, "BLOCK", block)
        found.add(chat_repair.cheapest_repair(rows))
    assert len(found) == 1


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."),
        (2, 5, "assistant", "Only an answer."), (3, 0, "user", ""), (3, None, None, None),
        (4, 0, "system", "Be kind."), (4, 1, "user", "Why"), (4, 2, "tool", "42."), (None, 0, "user", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, edits string")
    plans = {r.conv_id: tuple(r)[1:] for r in chat_repair.plan_repairs(turns).collect()}
    assert plans == {
        1: (1, 0, 1, 0, 1, 2, "KDK"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 1, 4, "RDR"), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    fixed = [tuple(r) for r in chat_repair.repair_conversations(turns).orderBy("conv_id", "position").collect()]
    assert fixed == [
        (1, 0, "K", "user", "Hello?"), (1, 1, "K", "assistant", "Hi."),
        (4, 0, "R", "user", "Be kind."), (4, 1, "R", "assistant", "42."),
    ]
    assert chat_repair.repair_digests(turns.limit(0)).count() == 0


def _runs(words):
    """All stretches of 24 words and 3 periods or more, by trying every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_against_every_period(spark):
    draw = random.Random(6)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "é " * 5000 + "b " * 30, " ".join(map(str, range(40))) + " x y z" * 9]
    for _ in range(60):
        words = draw.choices(["é", "b", "c", "dd"][: draw.choice([2, 4])], k=draw.randint(20, 400))
        at, period = draw.randrange(10), draw.randint(1, 90)
        words[at:] = [words[min(at + (i - at) % period, len(words) - 1)] for i in range(at, len(words))]
        texts.append("\t".join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string")
    for r in docs.select("text", word_runs(F.col("text")).alias("f")).collect():
        words = (r.text or "").split()
        want = _runs(words)
        assert sorted(map(tuple, r.f.runs)) == want and r.f.n_words == len(words)
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert docs.limit(0).select(word_runs(F.col("text"))).count() == 0


@pytest.fixture(scope="module")
def repositories(spark):
    shared, own = "Tr0ub4dor!manual", "hunter2!Secret9"
    rows = [(i, f"é pwd: {shared} end", f"owner{i % 5}", None) for i in range(10)]
    rows += [(20, f"pwd: {own}", "owner1", "x"), (21, f"pwd: {own}", "owner1", "x"), (21, f"pwd: {own}", None, "x")]
    rows += [(30, None, "owner1", None), (None, "", None, None), (31, "token = " + "0123456789abcdef" * 9 + " end", "a", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, value string")


def test_secrets_of_few_owners_are_live(repositories):
    found = secrets.find_secrets(repositories, "doc_id", F.col("doc_id"), F.col("source"))
    spans = sorted(((r.doc_id or -1), [(s.start, secrets.KINDS[s.kind], s.end, s.proved) for s in r.secrets]) for r in found.collect())
    own = [(0, "setting", 20, False)]
    token = [(0, "assign", 152, True), (8, "hex", 152, True)]
    assert spans == [(-1, []), (-1, []), *[(i, []) for i in range(1, 10)], (20, own), (21, own), (21, own), (30, []), (31, token)]
    everywhere = secrets.find_secrets(repositories, "doc_id", F.col("doc_id"), F.col("source"), most_owners=5)
    assert everywhere.where("doc_id < 10 and size(secrets) = 1").count() == 10
    assert secrets.find_secrets(repositories.limit(0), "doc_id", F.col("doc_id"), F.col("source")).count() == 0


def test_rules_take_ascii_letters_and_no_failing_matches():
    kinds = lambda text: [secrets.KINDS[c["kind"]] for c in secrets.candidates(text) if c["proved"]]
    assert kinds("PassWord: abcdefgh AKIA012345678901") == ["assign", "access"]
    assert kinds("toKen=abcdefgh token=short AKIA0123 " + "a" * 31) == []
