"""Operators against plain versions of their definitions, on small made-up rows."""

import base64
import hashlib
import random
import re
from collections import Counter

import pytest

from tessera.llm import decontaminate, host_rules, jaccard_join, personal_data, secrets, warc


def copies(rng: random.Random, words: int) -> list[str]:
    """Made-up texts in families: exact copies, chains of edited copies on both sides of a threshold, and loners."""
    texts = []
    for size in (2, 12, 60, 150, 400):
        for _ in range(3):
            own = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for _ in range(12):
                texts.append(" ".join(own))
                own = list(rng.choice([own, texts[-1].split()]))
                for _ in range(rng.randrange(1 + size // (words * 6))):
                    own[rng.randrange(len(own))] = f"w{rng.randrange(5000)}"
    return texts


def linked_groups(texts: list[str], words: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        own = text.lower().split()
        sets.append({tuple(own[at : at + words]) for at in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a in range(b):
            if right and 100 * len(sets[a] & right) >= percent * len(sets[a] | right) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    return group


@pytest.mark.parametrize(("words", "percent", "limits"), [(3, 90, {}), (5, 80, {}), (5, 80, {"largest_window": 3}), (5, 80, {"largest_region": 1000})])
def test_near_duplicate_groups(spark, words, percent, limits):
    texts = copies(random.Random(words), words)
    expected = linked_groups(texts, words, percent)
    assert len(texts) > len(set(expected)) > 15  # some copies link and some do not
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words, percent, **limits)
    assert [row.component_id for row in found.orderBy("doc_id").collect()] == expected


def test_steps_grow_no_faster_than_a_group_of_near_copies(spark, tmp_path):
    def rows(copies: int) -> int:
        rng = random.Random(3)
        own, texts = [f"w{at}" for at in range(300)], []
        for _ in range(copies):  # made-up copies, about half of whose pairs link
            texts.append(" ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.0115 else word for word in own))
        folder = tmp_path / str(copies)
        found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 80, folder=str(folder))
        assert found.select("component_id").distinct().count() < copies / 2
        return sum(spark.read.parquet(str(step)).count() for step in folder.iterdir())

    assert rows(400) < 6 * rows(100)


def test_crowded_windows_are_not_held_by_one_task(spark):
    placed = spark.range(40).selectExpr("id % 2 AS region", "id AS code").where("region = 0 or code < 9")
    sketches = spark.range(40).selectExpr("id AS code", "100L AS n_shingles", "cast(repeat(char(65 + id), 1024) AS binary) AS bins")  # no two can link
    found = jaccard_join.separate(placed, sketches, 80, 10, lambda rows, name: rows)
    assert sorted(map(tuple, found.collect())) == [(0, code) for code in range(2, 40, 2)]


def test_fixed_patterns_of_personal_data():
    def luhn(digits: str) -> bool:
        doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits))]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    def digits(text: str) -> str:
        return "".join(re.findall("[0-9]", text))

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    }
    rng, kinds = random.Random(1), Counter()
    pieces = ["a", "é", "@", "@b.c", ".", "-", " ", "+", "1", "25", "300", "10.0.0.1", "4111 1111 1111 1111", "0000", "(0)", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        expected = [(kind, *m.span()) for kind, (pattern, passes) in plain.items() for m in re.finditer(pattern, text) if passes(m[0])]
        assert [span[:3] for span in personal_data.fixed_spans(text)] == expected, text
        kinds.update(kind for kind, *_ in expected)
    assert min(kinds[kind] for kind in plain) > 100


def test_loose_forms_of_personal_data_are_learned(spark):
    rng = random.Random(6)
    number = lambda low, high: rng.randrange(low, high)
    name = lambda: "".join(rng.choices("abcdefghij", k=number(2, 9))) + rng.choice(["", "", "7", ".x"])
    texts = []
    for _ in range(500):  # made-up texts: strict forms, a few loose ones, and numbers of other kinds
        phone = f"({number(200, 999)}) 555-{number(1000, 9999)}"
        texts += [
            f"please call +1 {phone} in the morning", f"send it to {name()}@{name()}.{rng.choice(['com', 'example.org'])} or wait",
            f"the job ran on {number(1990, 2030)}-{number(10, 13)}-{number(10, 29)} {number(10, 24)}:{number(10, 60)} as planned", f"order {number(10**11, 10**12)} has left",
            f"we meet @ noon. bring {number(1, 99)} cups", f"rooms {number(100, 999)} {number(100, 999)} {number(100, 999)} are open",
        ]
        texts += [f"or dial {phone} at night"] * (rng.random() < 0.5)
    model = personal_data.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))

    def found(text: str) -> list[tuple[str, str]]:
        return [(span.kind, text[span.start : span.end]) for span in personal_data.find(text, model)]

    assert found("you can call (900) 555-2077 in the evening") == [("phone", "(900) 555-2077")]
    assert found("write to jo (at) mail (dot) com or wait") == [("email", "jo (at) mail (dot) com")]
    assert found("the job ran on 2019-11-12 10:22 as planned, order 123456789012 has left, we meet @ noon. bring 7 cups") == []


def test_fixed_patterns_of_secrets():
    plain = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    rng, kinds = random.Random(2), Counter()
    pieces = ["password", "Api_Key", "token", "=", ":", " ", '"', "AKIA", "ABCDEFGH01234567", "0123456789ab", "cdef01234567", "x", "hunter2", "é", "."]  # made up
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        expected = {(kind, *m.span()) for kind, (pattern, passes) in plain.items() for m in re.finditer(pattern, text) if passes(m)}
        assert {span[:3] for span in secrets.fixed_spans(text)} == expected, text
        kinds.update(kind for kind, *_ in expected)
    assert min(kinds[kind] for kind in plain) > 100


@pytest.mark.parametrize("before", ["AWS_SECRET_ACCESS_KEY=", "aws_secret_access_key = ", "DB_PASS=", "MYSQL_PWD="])
def test_values_of_names_with_underscores_are_priced(before):
    value = "q7/Rk2vX+9mTz4Lw"  # made up
    assert [span[:3] for span in secrets.find(f"export {before}{value}\n")] == [("password", 7 + len(before), 7 + len(before) + len(value))]


def test_values_of_letters_are_told_from_words(spark):
    prose = ["they said the ingredient was incorrect", "an incorrect ingredient spoils the soup"]
    values = ["kqzvTRnwpjXb", "wqhzkfmtrxbvnoys"]  # made up; copied texts do not make them words
    texts = [*prose, *[f"pwd: {values[0]} and passphrase: {values[1]}"] * 3, "password incorrect, the secret ingredient is missing"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = secrets.common_words(rows)
    assert [[text[span.start : span.end] for span in secrets.find(text, words=words)] for text in texts] == [[], [], values, values, values, []]
    assert len(secrets.common_words(rows, 3).keys() - set(secrets.COMMON_WORDS)) <= 3


def test_planted_passages(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=30)) for _ in range(20)]
    documents, planted = [], set()
    for doc_id in range(60):
        before, after = (" ".join(rng.choices(words, k=200)) for _ in range(2))
        if doc_id % 3:
            documents.append((doc_id, f"{before} {after}"))
            continue
        item = doc_id // 3
        edited = list(passages[item].upper())
        for at in rng.sample(range(len(edited)), item % 6):
            edited[at] = "q"
        documents.append((doc_id, f"{before}. {''.join(edited)}! {after}"))
        planted.add((doc_id, item))
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    found = rows.select("doc_id", decontaminate.leaks("text", benchmark).alias("leaks")).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(row.doc_id, row.item_id) for row in found} == planted and len(found) == len(planted)
    assert {row.doc_id for row in decontaminate.drop_leaked(rows, benchmark).collect()} == {doc_id for doc_id in range(60) if doc_id % 3}


def test_rule_measures(spark):
    def measured(text: str) -> tuple[int, ...]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        often = {window for window, count in Counter(windows).items() if count > 1}
        repeated = {at + step for at, window in enumerate(windows) if window in often for step in range(8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b ", "é ", "#", " ", "\n", "a b a b a b a b a\n", "\t", "\r\n", "\x1f"], k=rng.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame([(doc_id, text, f"host{doc_id % 7}") for doc_id, text in enumerate(texts)], "doc_id long, text string, host string")
    found = host_rules.judge(rows, "host").orderBy("doc_id").collect()
    expected = [measured(text) for text in texts]
    assert [(row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) for row in found] == expected
    assert [row.base_failed for row in found] == [words < 20 or 100 * repeated > 30 * words for words, *_, repeated in expected]
    assert not any(row.base_failed and row.kept for row in found)


def test_archive_round_trip_in_segments(spark, tmp_path):
    rng = random.Random(5)
    pages = [(page, "u", "".join(rng.choices("aé漢\r\n WARC/1.1", k=rng.choice([0, 1, 99, 100, 101, 5000])))) for page in range(40)]
    pages += [(page + 40, url, html) for page, url, html in pages[::2]]
    run = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive", segment_bytes=100)
    first: dict[str, int] = {}
    expected = []
    for page, _, html in pages:
        own = first.setdefault(html, page)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.append((page, len(html.encode()), digest, "response" if own == page else "revisit", None if own == page else own))
    found = warc.read(spark, f"{tmp_path}/archive", run).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert [tuple(row) for row in found.orderBy("page_id").collect()] == expected


def test_archive_keeps_records_that_end_at_any_place_of_a_read_buffer(spark, tmp_path):
    pages = spark.range(20_000).selectExpr("id AS page_id", "repeat('u', int(id % 601)) AS url", "if(id % 5 = 0, 'x\r\n\r\n', '') AS html")
    run = warc.write(pages, f"{tmp_path}/archive")
    spark.conf.set("io.file.buffer.size", "1024")  # many borders of buffers in a small archive
    try:
        found = warc.read(spark, f"{tmp_path}/archive", run).select("page_id", "payload_bytes").collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert sorted(map(tuple, found)) == [(page, 0 if page % 5 else 5) for page in range(20_000)]
