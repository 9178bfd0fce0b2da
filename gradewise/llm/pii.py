"""Finding and masking personal data with Spark's own text functions.

Patterns propose spans, checksums and number ranges confirm them, and words shortly before
a span raise the score of kinds whose form alone proves little. Positions are counted in
code points from 0, with the end exclusive.

=============  ===================================================  =======================
kind           form                                                 confirmed by
=============  ===================================================  =======================
email          address                                              its form
ip             four numbers joined by dots                          no number above 255
card           digits, single spaces or hyphens between them        13 to 19 digits, Luhn
phone          ``+`` and a number with usual punctuation            9 to 15 digits
iban           international bank account number                    15 to 34 characters, mod 97
local_phone    ten digits grouped 3-3-4, without ``+``              a word like "phone" before
national_id    nine digits grouped 3-2-4                            a word like "SSN" before
=============  ===================================================  =======================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import text_or_empty

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"
HIT_TYPE = "array<struct<start:int,value:string,before:string>>"
ACCEPTED_SCORE = 0.5
CONTEXT_CHARACTERS = 40
HITS_PER_BLOCK = 100


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that every text with such a span passes. ``score`` holds for
    a confirmed span, and ``bonus`` is added where ``context`` occurs shortly before it.
    """
    name: str
    pattern: str
    hint: str
    score: float
    context: str = ""
    bonus: float = 0.0


# The patterns never give back what they have taken (possessive quantifiers) and begin
# only where a run of such characters begins or the previous match has ended, so time
# stays proportional to the text however long its runs are.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.7,
         r"\b(ip|address|host|server)\b", 0.2),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][0-9 -]{11}", 0.8, r"\b(card|visa|credit|karte|tarjeta|carte)\b", 0.2),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7,
         r"\b(phone|tel|call|mobile|telefon|teléfono|téléphone)\b", 0.2),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", 0.9, r"\b(iban|account|konto|cuenta|compte)\b", 0.1),
    Kind("local_phone", r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9])",
         r"[0-9]{3}[.\x20-][0-9]{4}", 0.3, r"\b(phone|tel|call|mobile|telefon|teléfono|téléphone)\b", 0.4),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-[0-9]{2}-", 0.3,
         r"\b(ssn|social security|national id)\b", 0.5),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])


def _last(text: Column) -> Column:
    """The characters at the end of ``text`` that count as context of what follows."""
    return F.substring(text, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)


def _hits(text: Column, pattern: str) -> Column:
    """Start and value of every match, leftmost first and without overlaps, and the
    characters shortly before it.

    Splitting by the pattern gives the text between matches, so lengths add up to starts.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        before = _last(F.concat(state["before"], part["gap"]))
        hit = F.struct(start.alias("start"), part["value"].alias("value"), before.alias("before"))
        return F.struct(
            (start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            _last(F.concat(before, F.coalesce(part["value"], F.lit("")))).alias("before"),
            F.when(part["value"].isNull(), state["found"])
            .otherwise(F.concat(state["found"], F.array(hit))).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda hit: F.struct(
            (hit["start"] + state["at"]).alias("start"), hit["value"].alias("value"), hit["before"].alias("before")))
        return F.struct((state["at"] + block["at"]).alias("at"),
                        F.concat(state["found"], F.array(moved)).alias("found"))

    def in_blocks(parts: Column) -> Column:
        """Adding to a list copies it, so lists are kept short and put together at the end."""
        def found_in(i: Column) -> Column:
            # Every match has a character at least, so so many parts hold a block's context.
            earlier = F.slice(parts, F.greatest(i * HITS_PER_BLOCK - CONTEXT_CHARACTERS, F.lit(0)) + 1,
                              F.least(i * HITS_PER_BLOCK, F.lit(CONTEXT_CHARACTERS)))
            before = F.array_join(F.transform(earlier, lambda part: F.concat(part["gap"], part["value"])), "")
            nothing = F.struct(F.lit(0).alias("at"), _last(before).alias("before"),
                               F.array().cast(HIT_TYPE).alias("found"))
            return F.aggregate(F.slice(parts, i * HITS_PER_BLOCK + 1, F.lit(HITS_PER_BLOCK)), nothing, add)

        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / HITS_PER_BLOCK).cast("int"))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{HIT_TYPE}>").alias("found"))
        return F.flatten(F.aggregate(F.transform(numbers, found_in), none, join, lambda state: state["found"]))

    return F.transform(F.array(parts), in_blocks)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return (F.length(digits) > 0) & (total % 10 == 0)


def mod97_valid(code: Column) -> Column:
    """Whether an account number without spaces leaves 1 when divided by 97."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        number = F.ascii(character)
        return F.when(number < 58, rest * 10 + number - 48).otherwise(rest * 100 + number - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        code = F.replace(value, F.lit(" "), F.lit(""))
        return F.when(F.length(code).between(15, 34), mod97_valid(code)).otherwise(False)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    def scored(hit: Column) -> Column:
        near = F.rlike(F.lower(hit["before"]), F.lit(kind.context))
        bonus = F.when(near, kind.bonus).otherwise(0.0) if kind.context else F.lit(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), hit["start"].alias("start"),
                        (hit["start"] + F.length(hit["value"])).alias("end"), hit["value"].alias("value"),
                        (F.lit(kind.score) + bonus).alias("score"))

    found = F.filter(_hits(text, kind.pattern), lambda hit: _confirmed(kind.name, hit["value"]))
    kept = F.filter(F.transform(found, scored), lambda span: span["score"] >= ACCEPTED_SCORE)
    possible = F.contains(text, F.lit(kind.hint)) if kind.hint == "@" else F.rlike(text, F.lit(kind.hint))
    return F.when(possible, kept.cast(SPAN_TYPE)).otherwise(F.array().cast(SPAN_TYPE))


def find_spans(text: str | Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All personal data of a text: by kind in the given order, then by start.

    A null or empty text has none. Spans of different kinds may overlap. Repeated rows
    and ties do not matter: each text is judged alone.
    """
    text = text_or_empty(text)
    some_digit_or_at = F.rlike(text, F.lit("[0-9@]"))
    return F.when(some_digit_or_at, F.concat(*[_spans(text, k) for k in kinds])) \
        .otherwise(F.array().cast(SPAN_TYPE))


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: str | Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Where spans overlap, the first one names the whole stretch. A null text stays null.
    """
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["at"], span["end"])
        gap = F.substring(state["rest"], F.lit(1), span["start"] - state["at"])
        return F.struct(
            end.alias("at"),
            F.substring(state["rest"], end - state["at"] + 1, F.length(state["rest"])).alias("rest"),
            F.when(span["start"] < state["at"], state["done"]).otherwise(
                F.concat(state["done"], gap, F.lit("<"), span["kind"], F.lit(">"))).alias("done"))

    def add_block(state: Column, block: Column) -> Column:
        """Each block works on its own stretch of the text, so long texts are not copied for every span."""
        end = F.greatest(state["at"], F.array_max(block["end"]))
        stretch = F.substring(text, state["at"] + 1, end - state["at"])
        begin = F.struct(state["at"].alias("at"), stretch.alias("rest"), F.lit("").alias("done"))
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(
            F.aggregate(block, begin, add, lambda s: s["done"]))).alias("parts"))

    def close(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    def in_blocks(ordered: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(ordered) - 1) / HITS_PER_BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda i: F.slice(ordered, i * HITS_PER_BLOCK + 1, F.lit(HITS_PER_BLOCK)))
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(blocks, nothing, add_block, close)

    return F.when(F.size(spans) > 0, F.transform(F.array(ordered), in_blocks)[0]).otherwise(text)


def with_spans(docs: DataFrame, text: str = "text", column: str = "spans") -> DataFrame:
    """``docs`` with a column of the personal data found in each whole text.

    A column of that name is replaced; all other columns and rows stay as they are.
    """
    return docs.withColumn(column, find_spans(text))
