"""Licence detection by canonical digests.

A text and every line of it are brought to one canonical form: lower case, no
punctuation, no copyright lines, no title above the text, one spelling of words
that licences spell in several ways. Its digest is joined with the digests of known licence
texts and notices. All of it runs as SQL expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.filters import sent_to_all
from tidewater.llm.tables import read_corpus

# Words that licence texts spell in several ways, and the spelling kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "http ": "https ",
}

# What notices call each licence, by its identifier.
NAMES = {
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "Zlib": ["the zlib License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")', "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
for _n in ("2.0", "3.0"):
    NAMES[f"GPL-{_n}"] = [f"the GNU General Public License{v}{_n[0]}" for v in (", version ", " v", " ")] + [f"the GNU GPL v{_n[0]}", f"the GPL v{_n[0]}", f"GPLv{_n[0]}"]
for _n in ("2.1", "3.0"):
    NAMES[f"LGPL-{_n}"] = [f"the GNU Lesser General Public License{v}{_n.removesuffix('.0')}" for v in (", version ", " v", " ")] + [f"the GNU LGPL v{_n.removesuffix('.0')}"]
for _code, _terms in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    _long = f"Creative Commons {_terms} 4.0 International"
    NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"a {_long} License", f"the {_long} License", _long]

# Lines that say so: any of these words before any name, or an identifier after the tag.
PHRASES = [f"{subject}{verb} under" for subject in ("", *(f"This {what} is " for what in ("project", "work", "software", "program", "file", "code", "document"))) for verb in ("licensed", "released", "distributed")]
TAG = "SPDX-License-Identifier:"

# Title lines above a licence's text, as they are once simplified.
_KIND = r"(?:mit|expat|isc|zlib|apache|mozilla public|gnu (?:lesser |library |affero )?general public|gnu free documentation|(?:[23] clause |new |simplified |modified |revised )*bsd(?: [23] clause)?(?: new or revised| simplified)?)"
_TITLES = [
    rf"(?:the )?(?:{_KIND} )?license(?: mit| isc| expat)?(?: version [\d ]+)?",
    r"version \d(?: \d+)*(?: \p{L}+ \d{4})?",
    r"https www (?:apache|gnu|mozilla) org licenses",
    r"creative commons(?: legal code)?",
    r"(?:creative commons )?(?:cc0 1 0 universal|attribution(?: noncommercial| sharealike| noderivatives)* 4 0 international)(?: public license)?",
]
_HEADING = rf"\A(?:\s*+(?:{'|'.join(_TITLES)}) ?(?=\n|\z))+"
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # behind it, licences tell how to apply them

BROADCAST_ROWS = 100_000  # a digest and a name each
TEXT_FOLDER = Path(__file__).parent / "licence_texts"


def _simplified(text: Column) -> Column:
    """Lower case, every run of punctuation and blanks as one blank, line ends kept, copyright lines empty."""
    plain = F.regexp_replace(F.lower(F.replace(text, F.lit("\r"), F.lit("\n"))), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, kept in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(kept))
    return F.regexp_replace(plain, r"(?m)^ ?(?:copyright (?:c |\p{N}|yyyy )|copr |all rights reserved).*$", "")


def _untitled(simplified: Column) -> Column:
    """The simplified text without the title lines that it begins with."""
    return F.regexp_replace(simplified, _HEADING, "")


def canonical_digest(simplified: Column) -> Column:
    """SHA-256 of the simplified text with all white space as single blanks."""
    return F.sha2(F.trim(F.regexp_replace(simplified, r"\s+", " ")).cast("binary"), 256)


def _forms(text: str) -> set[str]:
    """The text as it is, without advice on its use behind the terms, and with bullets for numbers."""
    terms, end, _ = text.partition(_END_OF_TERMS)
    return {text, terms + end, terms, re.sub(r"(?m)^\s*\d\. ", "* ", text)}


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, kind, text) of the licence texts and notices that come with the library."""
    texts = [(path.stem, "text", form) for path in sorted(TEXT_FOLDER.glob("*.txt")) for form in sorted(_forms(path.read_text(encoding="utf-8")))]
    notices = [(licence, "notice", f"{phrase} {name}") for licence, names in NAMES.items() for name in names for phrase in PHRASES]
    notices += [(licence, "notice", f"{TAG} {licence}") for licence in sorted(NAMES.keys() | {name for name, _, _ in texts})]
    return spark.createDataFrame(texts + notices, "licence string, kind string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, whole_text, licences, n_lines): the known licences that a document is or names.

    ``whole_text`` is the licence whose text equals the whole document, null
    if none does; ``licences`` lists those of single lines too, in order, and
    ``n_lines`` counts the lines that matched. A document that holds nothing,
    or nothing but copyright lines, matches none; null counts as empty. Rows
    with the same id are taken together. Of several known licences with equal
    canonical text the alphabetically first counts.
    """
    digests = known.select("licence", canonical_digest(_untitled(_simplified(F.col("text")))).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    plain = docs.select(F.col(id_col).alias("id"), _simplified(F.coalesce(F.col(text_col), F.lit(""))).alias("plain"))
    units = plain.select(
        "id",
        F.explode(
            F.concat(
                F.array(F.struct(canonical_digest(_untitled(F.col("plain"))).alias("digest"), F.lit(True).alias("whole"))),
                F.transform(F.filter(F.split("plain", "\n"), lambda line: F.length(F.trim(line)) > 0), lambda line: F.struct(canonical_digest(line).alias("digest"), F.lit(False).alias("whole"))),
            )
        ).alias("unit"),
    ).select("id", "unit.digest", "unit.whole")
    matched = units.join(sent_to_all(digests.where(F.col("digest") != empty), BROADCAST_ROWS), "digest", "left").where(F.col("whole") | F.col("licence").isNotNull())
    whole = F.when(F.col("whole"), F.col("licence"))
    return (
        matched.groupBy("id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.min(whole).alias("whole_text"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.count(F.when(~F.col("whole"), F.lit(1))).alias("n_lines"),
        )
        .withColumnRenamed("id", id_col)
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences of every document, as a whole text or as a notice line."""
    return find_licences(read_corpus(spark, folder, "documents"), known_licences(spark))
