"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a projection of built-in functions over whole texts. Positions are code points, ends
exclusive. Patterns start a match only where the run of characters begins (or where the last match
ended), and repeat possessively, so long runs cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import free_name, let
from ticketflow.session import table


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)(.)"), F.lit(1))


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""

    def worth(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    total = F.aggregate(F.transform(_characters(F.reverse(_digits(value))), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number in IBAN form has the remainder 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + letter) % 97)

    return F.aggregate(_characters(turned), F.lit(0), add) == 1


def _octets(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")) <= 3) & F.forall(
        parts, lambda p: F.substring(F.regexp_replace(p, "^0+(?=.)", ""), 1, 3).cast("int") <= 255
    )


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


#: The countries whose account numbers have an IBAN form, by its length.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_number(length: int, countries: str) -> str:
    """The pattern of account numbers of one length, in one run or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a character it needs, its check and its context words."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    context: str
    score: float


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", lambda v: F.lit(True), r"mail|contact|write|kontakt|contacto|courriel", 0.8,
    ),
    Kind(
        "ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".", _octets, r"\bip\b|address|host|server|adresse|dirección", 0.5,
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++",
        "", lambda v: _between(14, 19)(v) & luhn(v), r"card|visa|credit|debit|karte|carte|tarjeta", 0.7,
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]",
        "+", _between(10, 15), r"phone|call|tel|mobile|fax|anruf|appel|llam", 0.6,
    ),
    Kind(
        # The length of the country ends the match, so that a capital word after it stays outside.
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account_number(*x) for x in IBAN_COUNTRIES.items())})(?![A-Za-z0-9])",
        "", mod_97, r"iban|account|bank|konto|compte|cuenta", 0.7,
    ),
    Kind(
        # A credential with its name, as in settings and code.
        "secret",
        r"(?i)(?<![a-z0-9])(?:api[_-]?key|access[_-]?key|secret|token|password|passwd|pwd)[\x22\x27]?\x20?[=:]\x20?[\x22\x27]?[a-z0-9+/_=-]{16,}+",
        "", lambda v: v.rlike(r"[=:].*[0-9]") & v.rlike(r"[=:].*[A-Za-z]"), r"auth|login|config|credential|bearer", 0.8,
    ),
)
#: The kinds with fixed patterns; the others are additions.
BASE_KINDS = ("email", "ip", "card", "phone")


#: Matches placed one after the other; longer lists are placed part by part, which keeps the cost low.
_PART = 256
_SPAN = "struct<start:int,order:int,kind:string,end:int,score:double>"


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """The valid matches of a kind, left to right, as (start, order, kind, end, score).

    The texts between matches and the matches themselves give the positions by their lengths. The
    context of a match is the text up to the next match of its kind, at most 40 characters each way.
    """
    match = "struct<start:int,end:int,before:string,value:string,after:string>"

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["value"])
        here = F.struct(start.alias("start"), end.alias("end"), x["before"], x["value"], x["after"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], here).alias("spans"))

    def scored(x: Column) -> Column:
        around = F.lower(F.concat_ws(" ", F.right(x["before"], F.lit(40)), x["value"], F.left(x["after"], F.lit(40))))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), F.lit(0.2)).otherwise(F.lit(0.0))
        return span(x["start"], x["end"], F.round(score, 2))

    def span(start: Column, end: Column, score: Column) -> Column:
        named = (start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), end.alias("end"))
        return F.struct(*named, score.alias("score"))

    def in_part(pairs: Column) -> Column:
        """The length of a part of the text and its valid spans, counted from its start."""
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{match}>").alias("spans"))

        def checked(state: Column) -> Column:
            valid = F.filter(state["spans"], lambda x: kind.valid(x["value"]))
            return F.struct(state["at"].alias("length"), F.transform(valid, scored).alias("spans"))

        return F.aggregate(pairs, zero, place, checked)

    def joined(parts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(
            parts, zero,
            lambda s, x: F.struct((s["at"] + x["length"]).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts")),
            lambda s: s["starts"],
        )

        def moved(part: Column, by: Column) -> Column:
            return F.transform(part["spans"], lambda x: span(x["start"] + by, x["end"] + by, x["score"]))

        return F.flatten(F.zip_with(parts, starts, moved))

    def found(values: Column, gaps: Column) -> Column:
        n = F.size(values)
        pairs = F.arrays_zip(F.slice(gaps, 1, n).alias("before"), values.alias("value"), F.slice(gaps, 2, n).alias("after"))
        firsts = F.sequence(F.lit(1), n, F.lit(_PART))
        parts = let(pairs, lambda every: F.transform(firsts, lambda at: in_part(F.slice(every, at, _PART))))
        return let(parts, joined)

    spans = let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda values: F.when(F.size(values) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: found(values, gaps))),
    )
    return F.when(F.contains(text, F.lit(kind.needs)), spans) if kind.needs else spans


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add the spans of personal data as an array of (start, order, kind, end, score), by start.

    Matches of one kind never overlap, those of different kinds may. A match that fails its check is
    dropped and not tried in parts. A null or empty text has an empty array. An existing column of
    the new name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def all_kinds(t: Column) -> Column:
        none = F.array().cast(f"array<{_SPAN}>")
        found = [F.coalesce(_matches(t, k, i), none) for i, k in enumerate(KINDS)]
        # Every kind holds a digit or an at sign.
        return F.when(t.rlike("[0-9@]"), F.sort_array(F.concat(*found))).otherwise(none)

    return docs.withColumn(out, let(whole, all_kinds))


def redact(docs: DataFrame, text: str = "text", least_score: float = 0.0) -> DataFrame:
    """`docs` with every span of at least `least_score` replaced by its kind in brackets."""
    spans = free_name(docs, "_spans")
    found = find_personal_data(docs, text, spans)

    def step(state: Column, x: Column) -> Column:
        fresh = (x["score"] >= least_score) & (x["start"] >= state["at"])
        gap = F.substring(F.col(text), state["at"] + 1, x["start"] - state["at"])
        return F.when(
            fresh, F.struct(x["end"].alias("at"), F.concat(state["done"], gap, F.lit("["), x["kind"], F.lit("]")).alias("done"))
        ).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    rest = F.aggregate(
        spans, start, step, lambda s: F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, F.length(text)))
    )
    return found.withColumn(text, F.when(F.size(spans) > 0, rest).otherwise(F.col(text))).drop(spans)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"), out="found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: x["kind"].isin(*kinds))

    return docs.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
        F.array_join(F.transform("found", lambda x: x["score"].cast("string")), ",").alias("scores"),
    )
