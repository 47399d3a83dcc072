"""Training-data operators against brute force, exact round trips and held-out labels.

All texts, addresses, numbers and vectors in the rows below are made up for the tests.
"""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from crashsift.llm import language, mixing, packing, quality, repeats, simhash, surrogates, token_counts, url_filter, vector_search

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron", "inlet", "junco"]


def some_text(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, shared passages, null and empty texts, and a column that clashes with results."""
    base = [some_text(i, 60) for i in range(8)]
    passage = some_text("shared", 20)
    texts = [*base, base[0], base[1] + " end", base[2].upper(), f"{base[3]} {passage}", f"{passage} {base[4]}", None, "", " \n\t ", "one", "one two", "x " * 500]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score int")


def words(text):
    return (text or "").encode().split()


def test_quality_counts_match_a_direct_count(spark):
    texts = [some_text(1, 40), "a b c d e f g h " * 4, "", None, "x y\nx y\n\n \nz#|", "to be " * 30]

    def repeated(w):
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        return len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)})

    rows = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        t = texts[r.doc_id]
        lines = [x for x in (t or "").split("\n") if x.split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words(t)), repeated(words(t)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_label_model_trusts_rules_without_labels():
    draw = random.Random(3)
    patterns = {}
    for _ in range(4000):
        bad = draw.random() < 0.2
        votes = tuple(-1 if draw.random() < (0.8 if bad else 0.005) else 1 for _ in range(4))
        patterns[votes] = patterns.get(votes, 0) + 1
    model = quality.fit_label_model(sorted(patterns.items()), list("abcd"))
    assert abs(model.good_share - 0.8) < 0.03
    assert all(abs(x - 0.8) < 0.06 for x in model.caught.values())


def test_quality_agrees_with_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = quality.judge_quality(docs).where("not base_failed").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    right, n = judged.agg(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * n


def test_tokens_match_greedy_matching():
    vocabulary = {b" a", b" ab", b"abc", b"bcd", b"cde", b"de", b"e", b" abcdx", b"bc"}
    known = vocabulary | {bytes([b]) for b in range(256)}

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in known) :]
            n += 1
        return n

    draw = random.Random(5)
    tried = [b" " + bytes(draw.choice(b"abcdex") for _ in range(draw.randrange(12))) for _ in range(500)] + ["é".encode(), b""]
    assert token_counts.TokenCounter.build(sorted(vocabulary)).count(tried).tolist() == [greedy(w) for w in tried]


def test_mix_takes_exact_budgets_and_repeats_itself(spark, odd_docs):
    plan = mixing.plan_mix(odd_docs, (1, 2, 3)).cache()
    rows = plan.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and own[0].target <= 3 * own[0].source_size
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(mixing.plan_mix(odd_docs.repartition(5), (1, 2, 3)).collect()) == sorted(rows)
    mixed = mixing.apply_mix(odd_docs, plan)
    assert mixed.columns == odd_docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_vector_search_equals_brute_force(spark):
    draw = random.Random(7)
    vectors = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(400)] + [[0.25] * 6] * 30 + [None, [None] * 6, [float("nan")] * 6, [0.5], []]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<float>")
    whole = {r.vec_id: r.v for r in frame.select("vec_id", vector_search.integer_vector(F.col("embedding")).alias("v")).collect() if r.v is not None}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)}
    found = vector_search.top_inner_products(frame, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def test_surrogates_are_consistent_and_distinct(spark):
    texts = [
        "Write to kim.b@mail.example.com or KIM.B@mail.example.com, +1 (017) 555-7713.",
        "Mrs. Vera Lund at 10.20.30.40, card 4000 1234 5678 9010; again 4000123456789010.",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
        "Госпожа Иванова пришла.", "Version 1.2.3 of 2026-01-09 has 1234567 lines.", "", None,
    ]
    out = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    assert out[4:] == texts[4:]
    a, b = re.findall(r"[^\s,]+@[^\s,]+", out[0])
    assert a.lower() == b.lower() != "kim.b@mail.example.com" and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", out[0])
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", out[1])
    assert cards[0].replace(" ", "") == cards[1] != "4000123456789010"
    assert out[1].split()[1] in surrogates.NAMES["latin"][1] and re.match(r"Госпожа [А-Я][а-я]+ пришла", out[3])
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', out[2]) and out[2] != texts[2]
    many = spark.range(3000).select(F.concat(F.lit("Mr "), F.initcap(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")), F.lit("x")).alias("text"))
    assert surrogates.replace_personal_data(many, "k").distinct().count() == 3000


def test_phone_numbers_and_addresses_of_all_languages(spark):
    """Made-up numbers and addresses as they are written in English, French, German and Spanish texts."""
    found = [
        "Call +1 212 555 0147 now", "Call (212) 555-0147 now", "Call +44 20 7946 0958 now", "Call 020 7946 0958 now",
        "Appelez le +33 1 23 45 67 89 demain", "Appelez le 06 12 34 56 78 demain", "Appelez le 01.23.45.67.89 demain", "Appelez le +33 (0)6 12 34 56 78 demain",
        "Tel. +49 171 1234567 abends", "Tel. 030 1234567 abends", "Tel. 0171/1234567 abends", "Tel. (030) 123456-78 abends", "Tel. 0049 30 1234567 abends",
        "Llame al +34 912 34 56 78 hoy", "Llame al +34 612345678 hoy",
        "from 2001:db8::8a2e:370:7334 today", "de fe80::1 hier", "von 2001:0DB8:0:0:0:8A2E:370:7334 aus", "desde 2001:db8:: hoy",
    ]
    kept = ["Am 09.01.2026 12:30 Uhr", "le 01 02 2026 12 personnes", "08.00-12.00 14.00-18.00 Uhr", "std::vector a::b x :: Int", "at 12:30:45", "0.123456789 and 05 12"]
    rows = spark.createDataFrame(list(enumerate(found + kept)), "doc_id int, text string")
    out = [r.text for r in surrogates.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    for old, new in zip(found, out):
        number = re.search(r"[+(\d][\d ()./+-]+\d|\S*:\S*", old)[0]
        assert number not in new and new.split()[0] == old.split()[0] and new.split()[-1] == old.split()[-1]
        if ":" not in old:
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
            assert sum(a != b for a, b in zip(re.sub(r"\D", "", old)[-7:], re.sub(r"\D", "", new)[-7:])) >= 3
    assert out[len(found) :] == kept
    assert out[15].split()[1] == out[17].split()[1]


def test_names_stay_one_person_through_a_document(spark):
    """Made-up persons, with and without titles."""
    texts = [
        "Mr John Smith came. John Smith sat down, and Smith's dog too. SMITH left, said John.", "Then Mr Smith rang.",
        "Prof. Dr. Krause und Thomas Becker kamen. Beckers Hund auch.", "M. Dupont et Mme Claire Moreau. Dupont parle.", "Ayer vino Juan García. García habló.",
        "Dr Jones met Mary O'Neill. Jones spoke.", "Yes, Sir. Then the smith and the Bishop came.",
    ]
    out = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    for real in "John Smith SMITH Krause Thomas Becker Dupont Claire Moreau Juan García Jones Mary Neill".split():
        assert not any(real in text for text in out), real
    given, surname = out[0].split()[1:3]
    assert out[0] == f"Mr {given} {surname} came. {given} {surname} sat down, and {surname}'s dog too. {surname.upper()} left, said {given}."
    assert out[1] == f"Then Mr {surname} rang." and out[6] == texts[6]
    assert re.fullmatch(r"Prof\. Dr\. \w+ und [\w-]+ (\w+) kamen\. \1s Hund auch\.", out[2])
    assert re.fullmatch(r"M\. (\w+) et Mme [\w-]+ \w+\. \1 parle\.", out[3])


def test_repeats_match_a_direct_search(spark, odd_docs):
    texts = {r.doc_id: words(r.text) for r in odd_docs.collect()}
    first = {}
    for i, w in sorted(texts.items()):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for r in repeats.repeated_passages(odd_docs).collect():
        w = texts[r.doc_id]
        gone = {j + k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < r.doc_id for k in range(13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
        assert sum(x.length for x in r.repeats) == len(gone)


def test_texts_that_share_an_id_lose_their_own_repeats_only(spark):
    passage = some_text("passage", 20)
    long, short = f"{some_text(21, 50)} {passage}", some_text(22, 15)
    texts = [(1, passage), (2, long), (2, short), (2, f"{passage} {some_text(23, 70)}")]
    found = {r.n_words: [tuple(x) for x in r.repeats] for r in repeats.repeated_passages(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert found == {20: [], 70: [(50, 20)], 15: [], 90: [(0, 20)]}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr", "allow")]
    urls = {
        "http://a.Example.NET/en/1?x": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"), "http://example.net": (None, "allow"),
        "http://notexample.org/french": ("org/fr", "allow"), "http://casino-win.example.com/": (None, "block"), "no url": (None, "allow"), "": (None, "allow"), "x://org?a/fr": (None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id int, url string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(urls))] == list(urls.values())
    assert (found[0].host, found[0].path, found[99].host, found[99].rule) == ("a.example.net", "/en/1", "", None)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(universe, universe.where("key % 50 = 0"))
    assert universe.where(cascade.lists(F.col("key")) != F.expr("key % 50 = 0")).count() == 0
    assert len(cascade.levels) > 1


def test_filters_grow_with_the_list_and_not_with_the_universe(spark):
    def size(n):
        universe = spark.range(n).select(F.col("id").cast("string").alias("key"))
        cascade = url_filter.build_cascade(universe, universe.where("key < 20"))
        assert universe.where(cascade.lists(F.col("key"))).count() == 20
        return sum(bloom.bits for bloom in cascade.levels)

    assert size(200_000) <= 3 * size(2000)


def test_packing_keeps_every_piece(spark):
    draw = random.Random(11)
    sizes = [draw.randrange(900) for _ in range(300)] + [0, 5000]
    rows = packing.pack_sequences(spark.createDataFrame(list(enumerate(sizes)), "doc_id int, n int"), "n", permitted=(256, 1024)).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: (r.offset, r.length)):
            assert r.offset == end
            end += r.length
        assert end <= own[0].sequence_length == (256 if end <= 256 else 1024)
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in range(len(sizes))} == dict(enumerate(sizes))
    assert sum(sizes) > 0.93 * sum(own[0].sequence_length for own in by_sequence.values())


def test_near_duplicates_match_a_direct_comparison(spark, odd_docs):
    def print_of(text):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {r.doc_id: print_of(r.text) for r in odd_docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2)
    found = simhash.near_duplicates(odd_docs).collect()
    assert {r.doc_id: (r["print"] % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}


def test_crowds_split_into_blocks_stay_linked(spark):
    chain = [0]
    for i in range(40):
        chain.append(chain[-1] ^ (1 << i))
    nodes = spark.createDataFrame(list(enumerate(chain)), "node bigint, print bigint")
    links = simhash.near_links(nodes, radius=1, block=4).collect()
    group = {i: i for i in range(41)}
    for _ in range(41):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {0}


def test_a_small_language_is_learnt_beside_one_with_many_sequences(spark):
    """Made-up texts: random Chinese characters, and one short text in an invented language."""
    draw = random.Random(13)
    many = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(3)) for _ in range(80_000))
    rows = spark.createDataFrame([(1, many, "aa"), (2, many, "aa"), (3, "bano kiru tamo selu", "zz")], "doc_id int, text string, lang string")
    model = language.fit_languages(rows)
    assert model.languages == ["aa", "zz"] and len(model.codes) > 200_000
    judged = language.identify_languages(rows.where("doc_id = 3"), model).first()
    assert judged.found.lang_pred == "zz"


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held))
    judged = language.identify_languages(docs.where(held), model).select("row.lang", "found.*").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.98 * len(judged)
    texts = {lang: text for lang, text in docs.where("length(text) between 500 and 900").groupBy("lang").agg(F.min("text")).collect()}
    mixed = spark.createDataFrame([(1, f"{texts['en']} {texts['de']}"), (2, "123 !!"), (3, None), (4, "")], "doc_id int, text string")
    found = {r.row.doc_id: r.found for r in language.identify_languages(mixed, model).collect()}
    assert set(found[1].languages) == {"en", "de"} and all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (2, 3, 4))
