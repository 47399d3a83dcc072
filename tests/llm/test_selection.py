"""Importance resampling, MinHash groups and conversation repair against brute force; surrogates in endless texts.

All texts and turns below are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashsift.llm import conversations, importance, minhash, surrogates

WORDS = ["amber", "birch", "Cedar", "délta", "ember", "fjord", "grove", "heron", "inlet", "junco"]


def some_text(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near copies of all degrees, odd texts, a repeated row, a missing id and a column named like a result."""
    rows = []
    for i in range(12):
        words = some_text(i, 80).split()
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(words[: 80 - 2 * i])), (len(rows) + 2, " ".join(["New", *words[i:]]))]
    rows += [(100 + i, t) for i, t in enumerate([None, "", " \n", "one", "ONE", "one two", "a-b_c", "x" * 3000 + " y", rows[0][1].upper()])]
    rows += [rows[3], (None, some_text("nameless", 40))]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, rank int").cache()


def test_checksums_of_spans_of_any_length():
    draw = random.Random(1)
    data = np.frombuffer(draw.randbytes(70_000), np.uint8)
    sizes = [1, 2, 255, 256, 257, 512, 513, 9999, 65_537] + [draw.randrange(1, 40) for _ in range(500)]
    starts = np.array([draw.randrange(70_000 - n) for n in sizes])
    ends = starts + np.array(sizes)
    found = importance.span_checksums(data, starts, ends)
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_matches_a_direct_count(spark, docs):
    target = spark.createDataFrame([(some_text(3, 50),), (None,)], "text string")
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus, wanted = Counter(b for _, _, f in rows for b in f), Counter(features(some_text(3, 50))[1])
    size, goal = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * goal)))
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    expected = Counter((i, len(f), w := sum(map(gain, f)), w + noise(i)) for i, _, f in rows if i is not None)
    found = importance.importance_ranks(docs, target, percent=25).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found if r.doc_id is not None) == expected
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, sum(n >= 20 for _, n, _ in rows) * 25 // 100 + 1))
    assert [r.score for r in drawn] == sorted((r.score for r in found if r.n_features > 3 * 20 - 4), reverse=True)[: len(drawn)]
    sample = importance.resample(docs, target, percent=25)
    assert sample.columns == docs.columns and {r.doc_id for r in sample.collect()} == {r.doc_id for r in drawn}
    assert importance.importance_ranks(docs.limit(0), target.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 4])
def test_clusters_match_all_pairs(spark, docs, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", block)
    rows = docs.where("doc_id is not null").collect()
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in rows}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, own in sets.items():
            group[i] = min([group[i], *(group[j] for j, other in sets.items() if own and 100 * len(own & other) >= 80 * len(own | other))])
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert [r.kept for r in found if r.doc_id is None] == [True]


def test_members_of_a_crowd_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            found.add(len(batch))
            yield batch

    # no two sets are alike, so all members but the first meet all blocks
    rows = [(1, i, np.arange(9 * i, 9 * i + 9, dtype=np.uint64).tobytes(), 0, 3) for i in range(6)]
    members = spark.createDataFrame(rows, "crowd bigint, node bigint, data binary, first bigint, blocks int")
    links = minhash.links(members.mapInArrow(counted, members.schema), minhash.similar_sets)
    assert all(link.a == link.b for link in links.collect())
    assert found.value == len(rows)


def test_no_documents_no_clusters(spark, docs):
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def cheapest(turns):
    """(cost, edits, initials) of the best repair, by trying all; turns are (initial, must go, truncated)."""
    found = []

    def go_on(i, left, edits, cost, added):
        if not re.fullmatch("(s?(ua)*u?)?", left):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", left):
            found.append((cost, edits, left))
        if added < 2:
            for role in "ua":
                go_on(i, left + role, edits + "I", cost + 2, added + 1)
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            go_on(i + 1, left, edits + "D", cost + 3, 0)
            if not must_go:
                go_on(i + 1, left + initial, edits + "K", cost + truncated, 0)
                for role in "ua":
                    go_on(i + 1, left + role, edits + "R", cost + truncated + 2, 0)

    go_on(0, "", "", 0, 0)
    return min(found)


def test_repairs_are_the_cheapest_of_all(spark):
    draw = random.Random(4)
    rows, expected = [], {}
    for conversation in range(400):
        turns, seen = [], set()
        for turn in range(draw.randrange(5)):
            role, text = draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), draw.choice(["Yes.", "No", " \n", "Why? ", None, f"{turn}!"])
            rows.append((conversation, turn * 2, role, text))
            blank = not (text or "").strip()
            turns.append(((role or " ")[0], blank or (role, text) in seen, not blank and (role, text) not in seen and text.strip()[-1] not in ".!?"))
            seen.add((role, text))
        expected[conversation] = (*cheapest(turns)[:2], max(len(turns) - 1, 0))
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    found = conversations.repair_report(turns, spark.range(400).withColumnRenamed("id", "conv_id")).collect()
    assert {r.conv_id: (r.cost, r.audit, r.gaps) for r in found} == expected
    left = {}
    for r in sorted(conversations.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {r.conv_id: r.repaired_sha256 for r in found} == {i: hashlib.sha256("\n".join(left.get(i, [])).encode()).hexdigest() for i in expected}
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_long_conversations_are_given_out_as_they_go():
    draw, conversation, held = random.Random(5), conversations.Conversation(1), 0
    for turn in range(20_000):
        conversation.add(turn, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "No", ""]), False)
        held = max(held, turn - len(conversation.audit))
    assert held < 200


def test_endless_names_and_addresses(spark):
    n = 100_000
    texts = ["John " * n + "Smith came", "Mr " + "J. " * n + "Smith came", "ann@example" + ".mail" * n + ".org now", "Mr Smith" + "-Smith" * n + " came"]
    out = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").select("text").collect()
    for old, (new,) in zip(texts, out):
        assert "Smith" not in new and "John" not in new and "example" not in new
        assert len(new.split()) == len(old.split()) and new.split()[-1] == old.split()[-1]


def test_members_that_only_answer_are_reached_through_any_link():
    linked = np.array([[1, 1, 0, 0], [1, 1, 1, 0], [0, 1, 1, 0], [0, 0, 0, 1]], bool)
    assert minhash.join_alike(np.array([True, True, False, False]), lambda i: linked[i]).tolist() == [0, 0, 0, 3]
    assert minhash.join_alike(np.ones(4, bool), lambda i: linked[i]).tolist() == [0, 0, 0, 3]
