"""Personal data, text statistics and URL rules against plain Python."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starforge.llm import outliers, pii, urls

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return kind == "email" or (14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    # Made-up fragments; the card number is a well-known test number.
    parts = ["1", "4", "25", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "555", "4539578763621486", "192.168.1.", "x@y.de", "ü"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = sorted(
            (m.start(), i, m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(k, m[0])
        )
        assert [(s.start, pii.KINDS.index(s.kind), s.end) for s in pii.find_spans(text) if s.base] == want, text


def test_touching_items_are_told_apart(spark):
    # Made up: a phone number that runs into an address, and a number that is no card.
    docs = [(i, f"call +1 (826) 555-40{i:02d} 190.137.223.204 now") for i in range(20)]
    docs += [(50 + i, f"write to ann{i}@mail.example.com or call +1 826 555 40{i:02d}") for i in range(20)]
    docs += [(100, "version 1234567890123456 of it"), (101, None), (102, ""), (None, "a@b.com")]
    got = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [s.kind for s in got[3]] == ["phone", "ip"] and not got[3][0].base
    assert [s.kind for s in got[53]] == ["email", "phone"]
    assert got[100] == got[101] == got[102] == [] and len(got[None]) == 1
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_votes_find_what_no_strict_pattern_does(spark):
    # Made-up people and numbers.
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choices("23456789", k=n))
    strict = ["call +1 (826) 555-{}", "phone +44 826 555 {}", "mail ann{}@mail.example.com", "contact bob{}@example.org today"]
    hidden = ["tel. (974) 555-{}", "phone 0974 555 {}", "mail ann{} [at] mail.example.com", "contact: bob{} at example dot org"]
    other = ["order 2024-01-15 {}", "isbn 978 316 148 {}", "between 1987 1988 and {}", "page 120-130 {}", "in 2021-11-{} it was"]
    docs = [(kind * 1000 + i, forms[i % len(forms)].format(digits(4))) for kind, forms in enumerate((strict, hidden, other)) for i in range(200)]
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert not any(s.base for i in range(1000, 1200) for s in spans[i])
    assert sum(len(spans[i]) == 1 for i in range(1000, 1200)) >= 190
    assert sum(len(spans[i]) > 0 for i in range(2000, 2200)) <= 10


def test_long_runs_take_linear_time():
    for part in ("1", "1 ", "(1", "a", "a at ", "a dot ", "12-", "a@", "1."):
        pii.find_spans(part * 200_000)


def test_statistics_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a a a a", "#|<x>\n\n#|<x>\n ", "a b c\na b c\né b c"]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "é", "\t", "*"], k=200)) for _ in range(30)]

    def plain(text: str | None) -> tuple:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 3)}
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)

    got = outliers.text_statistics(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    for r in got.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text), r.text


def test_junk_is_an_outlier_in_a_hot_source(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(80, 400))), "en", "big" if i % 3 else None) for i in range(900)]
    docs += [(1000 + i, " | ".join(rng.choices(words, k=100)), "en", "big") for i in range(60)]
    docs += [(2000, None, None, None), (2001, "few words", "en", "big")]
    got = {r.doc_id: r for r in outliers.reject_outliers(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept for i in range(900))
    assert not any(r.kept for i, r in got.items() if i >= 1000)
    assert got[2000].base_failed and got[2001].base_failed


def test_junk_is_an_outlier_where_it_is_two_fifths(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    docs = [(i, (" " if i < 360 else " | ").join(rng.choices(words, k=rng.randint(80, 400))), "en", "x") for i in range(600)]
    got = outliers.reject_outliers(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("kept").collect()} == set(range(360))


def test_small_sources_are_judged_like_large_ones(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    sources = ["large"] * 400 + ["small"] * 50 + [f"single {i}" for i in range(40)]
    junk = {*range(400, 408), *range(450, 455)}
    docs = [
        (i, (" | " if i in junk else " ").join(rng.choices(words, k=rng.randint(80, 400))), "en" if i % 7 else None, source)
        for i, source in enumerate(sources)
    ]
    schema = "doc_id long, text string, lang string, source string"
    judged = lambda rows: {r.doc_id for r in outliers.reject_outliers(spark.createDataFrame(rows, schema)).where("kept").collect()}
    assert judged(docs) == set(range(490)) - junk
    assert judged(docs[:1]) == {0} and judged(docs[:0]) == set()


def test_cutoff_rejects_odd_texts_but_not_a_repeated_line(spark):
    assert abs(outliers.CUTOFF - 20.515) < 0.001
    rng = random.Random(8)
    draw = lambda low, high, n: [("".join(rng.choices("abcdefgh", k=rng.randint(low, high)))) for _ in range(n)]
    docs = [" ".join(draw(2, 9, rng.randint(80, 400))) for _ in range(400)]
    for _ in range(10):
        line = " ".join(draw(2, 9, 12))
        docs.append("\n".join([line, " ".join(draw(2, 9, 60)), line]))
    docs += [" ".join(draw(8, 11, 200)) for _ in range(10)]
    rows = [(i, text, "en", "x") for i, text in enumerate(docs)]
    got = outliers.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("kept").collect()} == set(range(410))


RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/x/"), urls.Rule("block", "com", "/de/")]


def test_longest_rule_decides(spark):
    # Made-up addresses.
    cases = {
        "http://A.org/y": ("a.org", "/y", "org/", "allow"),
        "http://w.a.org/x/1?q=://b.com/de/": ("w.a.org", "/x/1", "a.org/x/", "block"),
        "http://ba.org/x/1#f": ("ba.org", "/x/1", "org/", "allow"),
        "https://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "https://b.com?x": ("b.com", "", None, None),
        "b.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), RULES).collect() == []


def test_every_run_of_characters_is_counted_apart():
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz/.", k=40)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"url": texts, "accepted": [i % 2 == 0 for i in range(1000)]})
    runs = set()
    for text in texts:
        padded = "\0" * 5 + text
        for k in range(5, len(padded)):
            for order in range(6):
                runs |= {(order, padded[k - order : k]), (order, padded[k - order : k], padded[k])}
    counted = pa.Table.from_batches(urls._counted(iter([batch])))
    assert len(set(counted.column(0).to_pylist())) == len(runs)


def test_models_tell_rejected_urls(spark):
    rng = random.Random(4)
    host = lambda letters: "".join(rng.choices(letters, k=8))
    pages = [(i, f"http://{host('abcd')}.org/p") for i in range(300)] + [(i, f"http://{host('wxyz')}.com/de/p") for i in range(300, 600)]
    pages += [(i, f"http://{host('abcd')}.net/p") for i in range(600, 700)] + [(i, f"http://{host('wxyz')}.net/p") for i in range(700, 800)]
    got = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), RULES).collect()}
    assert sum(got[i] == "allow" for i in range(600, 700)) >= 90
    assert sum(got[i] == "block" for i in range(700, 800)) >= 90


def plain_scores(taught: list[tuple[str, bool]], judged: list[str]) -> list[float]:
    """The two models with dictionaries: counts of every byte after up to five bytes before it."""

    def grams(url: str):
        data = url.encode()
        for i, byte in enumerate(data):
            yield [(order, tuple(data[i - k] if i >= k else None for k in range(1, order + 1)), byte) for order in range(6)]

    seen = {side: Counter() for side in (False, True)}
    for url, accepted in taught:
        for found in grams(url):
            seen[accepted].update(found)
            seen[accepted].update(key[:2] for key in found)
    scores = []
    for url in judged:
        total = 0.0
        for found in grams(url):
            chance = {False: 1 / 256, True: 1 / 256}
            for key in found:
                chance = {s: (seen[s][key] + 2 * c) / (seen[s][key[:2]] + 2) for s, c in chance.items()}
            total += math.log(chance[True] / chance[False])
        scores.append(total / max(1, len(url.encode())))
    return scores


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(urls, "BATCH", 60)
    rng = random.Random(4)
    found = [f"https://{rng.choice('abc')}.{rng.choice(['org', 'com', 'net'])}/{rng.choice(['x', 'de', 'é'])}/{rng.randint(1, 40)}" for _ in range(400)]
    pages = spark.createDataFrame(enumerate([*found, None, ""]), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    held = {r.page_id for r in pages.where("pmod(xxhash64(url), 5) = 0").collect()}
    verdict = {f"{r.host}{r.path}": r.verdict == "allow" for r in RULES}
    taught = [(u, verdict[got[i].rule]) for i, u in enumerate(found) if got[i].rule and i not in held]
    assert len(taught) > 100 and any(r.rule is None for r in got.values())
    assert [got[i].score for i in range(402)] == pytest.approx([*plain_scores(taught, found), 0, 0], abs=1e-5)
