"""Personal data: against a plain search with Python's patterns, and hand-written cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gradewise.llm import pii

# All texts here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def accepted(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def searched(text: str | None) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "", re.ASCII) if accepted(kind, m.group()))


def spans_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    basic = tuple(k for k in pii.KINDS if k.name in PATTERNS)
    return [r[0] for r in df.select("i", pii.written(pii.find_spans("text", basic)).alias("s")).orderBy("i").select("s").collect()]


def test_equals_plain_search(spark):
    rng = random.Random(4)
    pieces = ["a", "ü", "😀", " ", "-", ".", "@", "+", "(", ")", "_", "1", "23", "255", "256", "0007", "x.y", "\n",
              "a@b.c", "me@mail.example.org", "10.0.0.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8", "+" * 50 + "123456789", "é" * 70 + " +49 30 1234567"]
    assert spans_of(spark, texts) == [searched(t) for t in texts]


def test_long_runs_take_little_time(spark):
    long = ["a" * 400_000, "7" * 400_000, "+1" + "(" * 400_000, "x@y." * 5_000, "1.2." * 50_000]
    assert spans_of(spark, long) == [searched(t) if len(t) < 300_000 else "" for t in long]


def test_checksums_and_context_add_spans(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now",
             "call 555-010-9999", "code 555-010-9999", "his SSN is 078-05-1120", "part 078-05-1120"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [r["kinds"] for r in df.select("i", pii.find_spans("text")["kind"].alias("kinds")).orderBy("i").collect()]
    assert found == [["iban"], [], ["local_phone"], [], ["national_id"], []]


def test_masking(spark):
    texts = ["write to me@example.org, or call +49 (30) 1234567!", "nothing", "", None, "a@b.cc"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["t"] for r in df.select("i", pii.masked("text", pii.find_spans("text")).alias("t")).orderBy("i").collect()]
    assert got == ["write to <email>, or call <phone>!", "nothing", "", None, "<email>"]


def test_masking_many_and_overlapping_spans(spark):
    many = "".join(f"{i} a{i}@b.cc, " for i in range(950))
    ten_digits = "call +1 555-010-9999 now"  # a number that two kinds may claim
    df = spark.createDataFrame([(0, many), (1, ten_digits)], "i int, text string")
    got = [r["t"] for r in df.select("i", pii.masked("text", pii.find_spans("text")).alias("t")).orderBy("i").collect()]
    assert got == ["".join(f"{i} <email>, " for i in range(950)), "call <phone> now"]
    spans = F.from_json(F.lit('[{"kind":"x","start":1,"end":5},{"kind":"y","start":3,"end":7},{"kind":"z","start":8,"end":9}]'),
                        "array<struct<kind:string,start:int,end:int>>")
    assert df.limit(1).select(pii.masked(F.lit("abcdefghijk"), spans)).first()[0] == "a<x>h<z>jk"


def test_context_reaches_over_earlier_spans(spark):
    codes = "".join(f"{100 + i}-45-6789 " for i in range(130))
    df = spark.createDataFrame([("SSN " + codes,), (codes + "x" * 40 + " SSN 078-05-1120",)], "text string")
    kinds = tuple(k for k in pii.KINDS if k.name == "national_id")
    starts = [r[0] for r in df.select(pii.find_spans("text", kinds)["start"]).collect()]
    assert starts == [[4, 16, 28, 40], [130 * 12 + 45]]


def test_other_columns_stay(spark):
    df = spark.createDataFrame([("a@b.cc", 1, 2)], "text string, spans int, start int")
    row = pii.with_spans(df).first()
    assert row["start"] == 2 and row["spans"][0]["value"] == "a@b.cc"
