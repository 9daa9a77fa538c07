"""Personal data, secrets and benchmark copies; every address, number and key here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from reelmart.llm import personal_data, secrets
from reelmart.llm.decontamination import benchmark_overlaps, drop_contaminated


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_personal(text):
    """The stated patterns, searched directly."""
    out = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, m.start(), m.end()))
    return out + [(3, m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]


def plain_secrets(text):
    name = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    out = [(m.start(), 0, m.end()) for m in name.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_forms_equal_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", "@z.com", "1.2.3.4", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4785380592391139",
             "+1 (555) 555-0100", "+12", ")", "-", " ", ".", "é", "7", "+", "_", "a", "password=", "Token: '", "abcdef0123456789",
             "AKIA", "ABCD1234EFGH5678", "api_key", "apikey = ", "\"", "ſecret=", "0" * 40]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert personal_data.base_spans(text) == plain_personal(text), text
        assert secrets.base_spans(text) == plain_secrets(text), text


@pytest.fixture(scope="module")
def field(spark):
    return personal_data.ShapeField.train(personal_data.labelled_examples(spark))


def test_field_finds_other_forms_and_leaves_numbers(field):
    found = field.spans(["please call (555) 555-0142 today", "call 555-555-0177.", "write to pat at mail7 dot com now",
                         "in 1998 there were 12 of 345", "order 4785380592391139", "at 10:30 on 2021-03-04", ""])
    assert [[k for k, _, _ in spans] for spans in found[:2]] == [[3], [3]]
    assert found[2] == [(0, 9, 29)]
    assert found[3:] == [[], [], [], []]


def test_field_finds_addresses_without_digit_or_sign(field):
    forms = ["pat at host dot com", "pat(at)host.net", "pat [at] host [dot] com", "Pat AT host DOT org"]
    assert field.spans([f"write to {a} today" for a in forms]) == [[(0, 9, 9 + len(a))] for a in forms]
    assert field.spans(["we met at noon. The end", "see www.example.com", "at home, at work", "a dot on the map"]) == [[]] * 4


def test_field_finds_every_number_of_a_long_list(field):
    numbers = [f"(555) 555-{i:04}" for i in range(1000)]
    text = ", ".join(numbers)
    assert [text[s:e] for _, s, e in sorted(field.spans([text])[0])] == numbers


def test_masking_keeps_other_columns_and_odd_rows(spark, field):
    rows = [(1, "a@b.cd and 10.0.0.1", "k"), (2, None, None), (3, "", "k"), (3, "clean text", "k"), (None, "+1 555 555 0100 é", "k")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((str(r.doc_id), str(r.text), str(r.spans)) for r in personal_data.mask_personal_data(frame, field).collect())
    assert got == sorted([("1", "<email> and <ip>", "k"), ("2", "None", "None"), ("3", "", "k"), ("3", "clean text", "k"),
                          ("None", "<phone> é", "k")])
    assert personal_data.find_personal_data(frame, field).count() == 5


def test_random_strings_are_secrets_and_names_are_not(spark):
    key = "q8Zr2LxV0pTf7WnB4sKd9Yh"
    frame = spark.createDataFrame([(1, f"é key {key} here"), (2, "get_user_name_from_file_path stays"),
                                   (3, None), (4, "internationalization considerations")], "doc_id long, text string")
    model = secrets.RandomnessModel.train(secrets.labelled_samples(spark, frame))
    got = {r.doc_id: r.spans for r in secrets.find_secrets(frame, model).collect()}
    assert got == {1: f"random:6:{6 + len(key)}", 2: "", 3: "", 4: ""}


def test_random_strings_joined_to_names_are_secrets(spark):
    key, other = "q8Zr2LxV0pTf7WnB4sKd9YhM", "Xw3kPz71VbQe9RtJ5uGm2CyN"
    texts = [f"client_session_value={key}", f"see example.com/account/reset/password-page/{key} now",
             f"first_user_name={key}/next_user_name={other}", "client_session_value=message_request_number_of_page"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secrets.RandomnessModel.train(secrets.labelled_samples(spark, frame))
    got = {r.doc_id: r.spans for r in secrets.find_secrets(frame, model).collect()}
    assert got == {i: ",".join(f"random:{t.index(k)}:{t.index(k) + 24}" for k in (key, other) if k in t)
                   for i, t in enumerate(texts)}


def test_benchmark_copies_with_substitutions(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghié", k=6)) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)]
    docs, dirty = [], set()
    for i in range(120):
        filler = [" ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(2)]
        inner = ""
        if i % 3 == 0:
            words = items[i % 20].split()
            for place in rng.sample(range(30), i % 4):
                words[place] = "other"
            inner = ", ".join(words).upper()
            dirty.add(i)
        docs.append((i, f"{filler[0]} {inner} {filler[1]}"))
    docs += [(500, None), (501, ""), (502, " ".join(items[0].split()[:9]))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short one")], "item_id long, text string")
    found = benchmark_overlaps(frame, benchmark).collect()
    assert {r.doc_id for r in found} == dirty and all(r.item_id == r.doc_id % 20 for r in found)
    assert {r.doc_id for r in drop_contaminated(frame, benchmark).collect()} == {i for i, _ in docs} - dirty
    assert benchmark_overlaps(frame, benchmark.where("false")).count() == 0
