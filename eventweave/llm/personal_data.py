"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.columns import let
from eventweave.session import prepare
from eventweave.sources.tables import read_table

_HITS = "array<struct<start:int,end:int,hit:string>>"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A run that can't match is skipped as a whole: the first guard lets a match begin only where a run
# or the previous match ends. Possessive repeats keep long runs from being tried again and again.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their account numbers, so that a match ends with the account.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_OF_COUNTRY = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_ELSEWHERE = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_OF_COUNTRY}|{_ELSEWHERE})(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+()-]|[0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])"

CONTEXT = {
    "iban": r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)",
    "local_phone": r"(?i)\b(?:phone|tel|call|fax|mobile|telefon|t[eé]l[eé]phone|tel[eé]fono)",
}
NEARBY = 40
MIN_SCORE = 0.6


def _hits(text: Column, pattern: str) -> Column:
    """All matches with their places in characters: the stretches between them give the offsets."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_HITS).alias("out"))
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), acc["out"]).otherwise(F.array_append(
            acc["out"], F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit")))).alias("out"))

    pairs = F.zip_with(between, matches, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, zero, step, lambda acc: acc["out"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    return F.call_function("luhn_check", _digits(text))


def mod97(text: Column) -> Column:
    """Whether an account number passes the mod-97 check, letters counting from 10."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(acc: Column, c: Column) -> Column:
        return F.when(c == "", acc).when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97) \
            .otherwise((acc * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


def _valid(kind: str, hit: Column) -> Column:
    n = F.length(_digits(hit))
    return {"email": F.lit(True), "ip": hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            "card": n.between(14, 19) & luhn(hit), "phone": n.between(10, 15),
            "iban": mod97(hit), "local_phone": F.lit(True)}[kind]


# Kind, pattern, score of a confirmed match. Kinds that need a word nearby start below the least score.
BASE = [("email", EMAIL, 0.9), ("ip", IP, 0.7), ("card", CARD, 0.9), ("phone", PHONE, 0.8)]
ADDED = [("iban", IBAN, 0.8), ("local_phone", LOCAL_PHONE, 0.4)]


def spans(text: Column) -> Column:
    """Personal data in a text as an array of ``(start, rank, end, kind, score)``, by start, then kind.

    Places count characters from 0, the end being exclusive. E-mail and IP
    addresses, card numbers that pass the Luhn check and international phone
    numbers always count. Bank accounts need a valid mod-97 checksum, and phone
    numbers without a country code a telling word shortly before. A null or empty
    text has none.
    """
    def of(t: Column, kind: str, pattern: str, score: float, rank: int) -> Column:
        def found(s: Column) -> Column:
            before = F.substring(t, F.greatest(s["start"] - NEARBY, F.lit(0)) + 1, F.least(s["start"], F.lit(NEARBY)))
            told = before.rlike(CONTEXT[kind]) if kind in CONTEXT else F.lit(False)
            return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                            F.lit(kind).alias("kind"), (F.lit(score) + F.when(told, 0.2).otherwise(0.0)).alias("score"))

        return F.filter(F.transform(F.filter(_hits(t, pattern), lambda s: _valid(kind, s["hit"])), found),
                        lambda s: s["score"] >= MIN_SCORE - 1e-9)

    kinds = [(*x, k) for k, x in enumerate(BASE + ADDED)]
    every = let(F.coalesce(text, F.lit("")), lambda t: F.sort_array(F.concat(*[of(t, *x) for x in kinds])))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    # Every kind has a digit or an @, which most texts lack.
    return F.when(text.rlike("[0-9@]"), every).otherwise(none)


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                         F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    return F.aggregate(found, zero, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    docs = read_table(prepare(spark), tables_dir, "documents")
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return docs.select("doc_id", spans(F.col("text")).alias("found")).select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
