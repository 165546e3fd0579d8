"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression, so detection and redaction run inside the scan of the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import packed, unpacked
from tessera.session import read_table

# Characters before a match that are searched for context words.
CONTEXT = 40
ACCEPT_FROM = 0.5
# Matches folded at a time. Growing one array by thousands of matches would copy it for each of them.
BLOCK = 100
_SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check of payment cards."""

    def add(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * F.when(i % 2 == 0, F.lit(2)).otherwise(F.lit(1))
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check (letters count 10 to 35)."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest, char):
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(add(a, c))) == 1


class Kind(NamedTuple):
    """One kind of personal data.

    ``hint`` is a cheap pattern that any text with a span must match; ``valid`` confirms a match;
    ``score`` is the score of a confirmed match, raised by 0.3 if a context word precedes it.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_MAIL = "A-Za-z0-9._%+-"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Countries by the length of their account numbers, which tells where a number ends if other
# words in capitals follow it.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of the known lengths, then those of any other country or length."""

    def of_length(length, countries):
        groups, rest = divmod(length - 4, 4)
        return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length(*x) for x in _IBAN_LENGTHS.items())})(?![A-Za-z0-9])"
    other = rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?:\x20?(?!{known})[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])"
    return f"{known}|{other}"


# A match starts where a run of its characters starts (or right after the match before), and runs
# are taken whole: that finds the same spans as plain patterns, in linear time on long runs.
KINDS = (
    Kind("email", "@", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}\z"), 0.6, "ip|address|host|server"),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9]){12}", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.length(_digits(m)).between(13, 19) & luhn_valid(_digits(m)), 0.7, "card|visa|credit|pay",
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind(
        "iban", r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", _iban_pattern(),
        lambda m: mod97_valid(F.replace(m, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank",
    ),
    # Nine digits in groups have no checksum: only a context word makes them count.
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security"),
)


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` elements; an empty one gives one empty block."""

    def cut(whole):
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(whole, start, F.lit(BLOCK)))

    return _with_value(items, cut)


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where the value is computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, leftmost first; offsets count characters."""
    between = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def last_chars(part):
        return F.substring(part, -CONTEXT, CONTEXT)

    # ``tail`` carries the end of the text so far, as context may stand before earlier matches.
    def add(seen, x):
        start = seen["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        ahead = last_chars(F.concat(seen["tail"], last_chars(x["before"])))
        near = F.lower(ahead).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, F.lit(0.3)).otherwise(F.lit(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        found = F.when(kind.valid(x["match"]) & (score >= ACCEPT_FROM), F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
        return F.struct(end.alias("at"), last_chars(F.concat(ahead, x["match"])).alias("tail"), found.alias("found"))

    empty = F.array().cast(_SPANS)

    def add_block(seen, block):
        start = F.struct(seen["at"].alias("at"), seen["tail"].alias("tail"), empty.alias("found"))
        return _with_value(
            F.aggregate(block, start, add),
            lambda new: F.struct(new["at"].alias("at"), new["tail"].alias("tail"), F.concat(seen["found"], F.array(new["found"])).alias("found")),
        )

    steps = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(b.alias("before"), m.alias("match")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    folded = F.aggregate(_in_blocks(steps), start, add_block, lambda seen: F.flatten(seen["found"]))
    return F.when(text.rlike(kind.hint), folded).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All personal data of a text as ``array<struct<kind, start, end, score>>``.

    Kinds follow each other as in ``KINDS``, the spans of a kind by their start; ``end`` is
    exclusive. Spans of different kinds may overlap. A null or empty text has none.
    """
    return F.concat(*(_spans_of(F.coalesce(text, F.lit("")), kind) for kind in KINDS))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    no_parts = F.array().cast("array<string>")

    def add_block(done, block):
        """Redact the text up to the end of a block; ``rest`` is what follows it."""
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        length = end - done["at"]

        def add(seen, s):
            between = F.substring(seen["piece"], seen["at"] - done["at"] + 1, s["start"] - seen["at"])
            part = F.concat(between, F.lit("["), F.upper(s["kind"]), F.lit("]"))
            inside = s["start"] < seen["at"]
            return F.struct(
                F.greatest(seen["at"], s["end"]).alias("at"),
                seen["piece"].alias("piece"),
                F.when(inside, seen["parts"]).otherwise(F.concat(seen["parts"], F.array(part))).alias("parts"),
            )

        piece = F.substring(done["rest"], F.lit(1), length)
        start = F.struct(done["at"].alias("at"), piece.alias("piece"), no_parts.alias("parts"))
        redacted = F.aggregate(block, start, add, lambda seen: F.array_join(seen["parts"], ""))
        return F.struct(
            end.alias("at"),
            F.substring(done["rest"], length + 1, F.length(done["rest"])).alias("rest"),
            F.concat(done["parts"], F.array(redacted)).alias("parts"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), text.alias("rest"), no_parts.alias("parts"))
    joined = F.aggregate(_in_blocks(ordered), start, add_block, lambda done: F.concat(F.array_join(done["parts"], ""), done["rest"]))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with their personal data redacted; all rows and columns stay.

    A column ``n_chars``, if there is one, is brought up to date. Null texts stay null.
    """
    counted = ["n_chars"] if "n_chars" in docs.columns else []
    spanned = packed(docs, "text", *counted).withColumn("spans", personal_spans(F.col("text")))
    clean = spanned.withColumn("text", redact(F.col("text"), F.col("spans")))
    if counted:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*unpacked(docs.columns, "text", *counted))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every text of ``documents``.

    ``spans`` lists every span as kind:start:end; ``base_sha256`` is a digest of the same list for
    the kinds email, ip, card and phone, for comparing two runs without their spans.
    """
    basic = ("email", "ip", "card", "phone")
    found = read_table(spark, sf_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in basic]
    digest = F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("found")).alias("spans"))
