"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words raise the score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import pack

# Groups that repeat are possessive: matching needs no stack and can't backtrack on long texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# A whole chain of digits with single spaces or dashes between them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){%s}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
# Looks ahead only, so that a candidate that fails its checksum hides no other that starts inside it.
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=((?:%s)(?![A-Za-z0-9])))" % "|".join(
    r"(?:%s)[0-9]{2}(?:\x20?[A-Z0-9]){%d}" % (countries, n - 4) for n, countries in IBAN_LENGTHS.items())
LOCAL_PHONE = r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

DIGITS = "regexp_replace(x.text, '[^0-9]', '')"
LUHN = f"""aggregate(transform(split(reverse({DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)), 0,
    (n, d) -> n + if(d > 9, d - 9, d)) % 10 = 0"""
# Letters count as 10 to 35; the first four characters move to the end.
MOD_97 = """aggregate(transform(split(concat(substring(replace(x.text, ' ', ''), 5), left(x.text, 4)), ''),
    c -> if(c between '0' and '9', int(c), ascii(c) - 55)), 0,
    (n, d) -> (n * if(d > 9, 100, 10) + d) % 97) = 1"""
NEAR = 40
# Matches placed together; at least NEAR.
BLOCK = 256
CARD_WORDS = "card|credit|visa|amex|carte|karte|tarjeta"
PHONE_WORDS = "phone|call|tel|fax|mobile|telefon|appel|llam"

# kind, text that every match holds, pattern, condition on a match x, score without context, context words
BASE_RULES = [
    ("email", "@", EMAIL, "true"),
    ("ip", ".", ADDRESS, rf"x.text rlike '^{BYTE}(?:[.]{BYTE}){{3}}$'"),
    ("card", "", CARD % "15,18", LUHN),
    ("phone", "+", PHONE, f"char_length({DIGITS}) between 8 and 15"),
]
MORE_RULES = [
    ("card", "", CARD % "12,14", LUHN, 0.6, CARD_WORDS),
    ("phone", "", LOCAL_PHONE, "true", 0.5, PHONE_WORDS),
    ("iban", "", IBAN, MOD_97, 0.9, "iban|bank|konto|compte|cuenta"),
]
KINDS = ["email", "ip", "card", "phone", "iban"]


def _sql(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, holds: str, pattern: str) -> str:
    """SQL array of all matches of a pattern, or of its group if it looks ahead only."""
    found = f"regexp_extract_all({text}, {_sql(pattern)}, {int(pattern == IBAN)})"
    return f"if(contains({text}, '{holds}'), {found}, cast(array() as array<string>))"


def _gaps(text: str, hits: str, pattern: str) -> str:
    """SQL array of the matches, each with the gap before it: lengths, the match, and the end of the gap."""
    # A match that looks ahead only is part of the gap after it. The blank in front gives one at the very start a gap too.
    text = f"concat(' ', {text})" if pattern == IBAN else text
    return f"""if(size({hits}) = 0, cast(array() as array<struct<gap:int,n:int,text:string,near:string>>), slice(
        zip_with({hits}, split({text}, {_sql(pattern)}, -1), (hit, gap) -> struct(
            char_length(gap) as gap, char_length(hit) as n, hit as text, right(gap, {NEAR}) as near)), 1, size({hits})))"""


def _blocks(gaps: str, pattern: str) -> str:
    """SQL for the matches in blocks, placed from the start of their block, so that no long array grows step by step."""
    n, passed = ("0", "''") if pattern == IBAN else ("x.n", "x.text")
    empty = "cast(array() as array<struct<start:int,end:int,text:string,near:string>>)"
    # Every match moves the place by a character or more, so NEAR matches hold all the context that a block needs.
    before = f"""if(b = 0, '', aggregate(slice({gaps}, b * {BLOCK} + 1 - {NEAR}, {NEAR}), '',
        (near, x) -> right(concat(near, x.near, {passed}), {NEAR})))"""
    return f"""if(size({gaps}) = 0, null, transform(sequence(0, (size({gaps}) - 1) div {BLOCK}), b -> aggregate(
        slice({gaps}, b * {BLOCK} + 1, {BLOCK}), struct(0 as at, {before} as near, {empty} as found),
        (a, x) -> struct(
            a.at + x.gap + {n} as at, right(concat(a.near, x.near, {passed}), {NEAR}) as near,
            concat(a.found, array(struct(a.at + x.gap as start, a.at + x.gap + x.n as end, x.text as text,
                lower(right(concat(a.near, x.near), {NEAR})) as near))) as found))))"""


def _placed(blocks: str, pattern: str) -> str:
    """SQL for all matches as structs of start, end, text and the words before; offsets count code points."""
    starts = f"""aggregate({blocks}, struct({-1 if pattern == IBAN else 0} as at, cast(array() as array<int>) as starts),
        (a, b) -> struct(a.at + b.at as at, concat(a.starts, array(a.at)) as starts), a -> a.starts)"""
    return f"""coalesce(flatten(zip_with({blocks}, {starts}, (b, at) -> transform(b.found, x -> struct(
        x.start + at as start, x.end + at as end, x.text as text, x.near as near)))), array())"""


def find_private_data(docs: DataFrame, least_score: float = 0.8) -> DataFrame:
    """Personal data of every document: ``row`` with its columns, ``base`` and ``spans``.

    ``base`` holds confirmed emails, IPv4 addresses, payment cards of 16 to 19 digits and phone numbers
    with a country code. ``spans`` has these and more: shorter cards, local phone numbers and IBANs whose
    score reaches ``least_score``; a word such as "card" or "call" in the 40 characters before adds 0.4. Both are arrays
    of (kind as index in KINDS, start, end, score), sorted; offsets count code points, the end excluded.
    A null text counts as empty. Repeated rows and null ids are searched like any other; columns of
    ``docs`` stay inside ``row``. Added spans never overlap a base span.
    """
    out = pack(docs).withColumn("_text", F.expr("coalesce(row.text, '')"))
    rules = [(f"_r{i}", *r) for i, r in enumerate([*BASE_RULES, *MORE_RULES])]
    out = out.withColumns({f"{c}h": F.expr(_matches("_text", r[1], r[2])) for c, *r in rules})
    out = out.withColumns({f"{c}g": F.expr(_gaps("_text", f"{c}h", r[2])) for c, *r in rules})
    out = out.withColumns({f"{c}b": F.expr(_blocks(f"{c}g", r[2])) for c, *r in rules})
    out = out.withColumns({c: F.expr(_placed(f"{c}b", r[2])) for c, *r in rules})

    def confirmed(c, kind, _, __, valid, score=1.0, words=None):
        worth = f"{score}" + (f" + if(x.near rlike '{words}', 0.4, 0.0)" if words else "")
        return (f"transform(filter({c}, x -> ({valid}) and {worth} >= {least_score}), x -> struct("
                f"{KINDS.index(kind)} as kind, x.start as start, x.end as end, double({worth}) as score))")

    n = len(BASE_RULES)
    out = out.withColumns({
        "base": F.expr(f"concat({', '.join(confirmed(*r) for r in rules[:n])})"),
        "_more": F.expr(f"concat({', '.join(confirmed(*r) for r in rules[n:])})")})
    out = out.withColumn("spans", F.expr(
        "if(size(_more) = 0, base, array_sort(concat(base, filter(_more, "
        "x -> not exists(base, b -> b.start < x.end and x.start < b.end)))))"))
    return out.select("row", "base", "spans")


def joined_spans(column: str) -> str:
    """SQL text ``kind:start:end``, comma-joined."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({column}, x -> concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')"
