"""Known licenses in documents, by digests of canonical texts.

Two texts are the same license when they agree after case, punctuation, white space,
copyright lines, title lines and equivalent spellings are made uniform. The canonical
form of each whole document and of each of its paragraphs and lines is hashed, and an
equi-join with the digests of known texts names the license. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.license_texts import KNOWN_LICENSES

#: Spellings that license texts use for each other, as (variant, canonical form).
EQUIVALENT_SPELLINGS = [
    ("licenc", "licens"),
    ("sub licens", "sublicens"),
    ("isation", "ization"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("judgement", "judgment"),
    ("merchantib", "merchantab"),
    ("non infring", "noninfring"),
    ("non commercial", "noncommercial"),
    ("per cent", "percent"),
    ("wilful", "willful"),
    (" v 2", " version 2"),
    (" v 3", " version 3"),
    ("copyright owner", "copyright holder"),
    ("https ", "http "),
    ("59 temple place suite 330 boston ma 02111 1307", "51 franklin street fifth floor boston ma 02110 1301"),
]
_COPYRIGHT_LINE = r"(?im)^[ \t#*/;-]*(?:copyright[ \t]+(?:\(c\)|©|[0-9\[<{])|\(c\)|©|all rights reserved).*$"
#: The name of a short license alone on a line, such as "The MIT License (MIT)".
_TITLE_LINE = (
    r"(?im)^[ \t#*/;-]*(?:the[ \t]+)?(?:(?:mit|isc|zlib|boost software|(?:(?:new|modified|revised|simplified|[23]-clause)[ \t]+)?bsd(?:[ -][23]-clause)?)"
    r"[ \t]+licen[sc]e|bsd-[23]-clause)(?:[ \t]*\([a-z0-9 -]+\))?(?:[ \t]+-[ \t]+version[a-z0-9 ,.-]+)?[ \t:#*/=-]*$"
)


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical form, with its line breaks."""
    body = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), _TITLE_LINE, "")
    plain = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}\n]+", " ")
    for variant, form in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(form))
    return plain


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one line with single spaces."""
    return F.trim(F.regexp_replace(lines, r"[ \n]+", " "))


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license_id, whole_text, n_lines) for each document and known license it holds.

    ``whole_text``: the document is that license and nothing else; ``n_lines``: its
    lines, and paragraphs of several lines, that are a known notice. ``known`` lists (license id, text). Null and empty
    texts match nothing; rows with one doc_id count as one document; other columns are
    ignored.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(known or KNOWN_LICENSES, "license_id string, known_text string")
    digests = table.select(F.sha2(canonical_text(canonical_lines(F.col("known_text"))), 256).alias("digest"), "license_id").distinct()
    lines = docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), canonical_text(F.col("lines")).alias("unit"))
    each = F.transform(F.split("lines", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), F.trim(line).alias("unit")))
    several = F.filter(F.split("lines", r"\n ?\n"), lambda part: F.trim(part, F.lit(" \n")).contains("\n"))
    parts = F.transform(several, lambda part: F.struct(F.lit(False).alias("whole"), canonical_text(part).alias("unit")))
    units = lines.select("doc_id", F.inline(F.concat(F.array(whole), each, parts))).where("unit != ''")
    found = units.select("doc_id", "whole", F.sha2("unit", 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "license_id").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
