"""License scans: texts that are a known licence, whatever their layout and spelling.

A text is reduced to a canonical form: lower case, no copyright lines, one
spelling for words that licences spell in several ways, and single spaces in
place of punctuation.  Texts with the same canonical form have the same digest,
so known licences are found by a hash join on digests.  The whole document is
looked up, and so is each of its lines, since licence notices often stand as one
line within other text.  A short licence is also known by its terms alone, so it is
found if it has lost its line breaks and the holders stand on the line of the terms.

Everything is built-in column functions.

Defined cases: a null, empty or punctuation-only text has no canonical form and
matches nothing; if two known licences share a canonical form, the first id by
order is given; repeated documents come out once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.license_texts import KNOWN_LICENSES
from trackside.llm.tables import read_table, saved

#: What follows "copyright" or "(c)" where a line of the terms, not one that names a holder, starts with it.
_TERMS_GO_ON = (
    r"notice|holder|owner|and\b|or\b|of\b|on\b|in\b|is\b|are\b|if\b|to\b|also\b|law|like\b|licen[sc]e|line\b|interest|permission|patent"
    r"|resulting|treaty|statement|disclaimer|doctrine|those\b|the\s+(?:software|library|program|work)\b"
)
COPYRIGHT_LINE = (
    rf"(?im)^[^\p{{L}}\n]*(?:copyright\b(?![^\p{{L}}\p{{N}}]*(?:{_TERMS_GO_ON}))|\(c\)(?!\s+(?:you|the|under|representations)\b)|©)[^\n]*$"
    r"|^[^\p{L}\n]*all rights reserved\.?[^\p{L}\n]*$"
)
#: Spellings of one word, and the one that stands for all.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "favour": "favor", "fulfil": "fulfill", "acknowledgement": "acknowledgment", "merchantibility": "merchantability",
    "noninfringement": "non infringement", "wilful": "willful", "judgement": "judgment", "https": "http",
}


#: How the terms of short licences begin, in canonical form, and the words that may name the licence and its holders before.
OPENINGS = "permission is hereby granted|permission to use copy modify|redistribution and use in source"
HOLDER_WORDS = 60


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if nothing is left."""
    return _in_one_spelling(F.regexp_replace(text, COPYRIGHT_LINE, " "))


def _in_one_spelling(text: Column) -> Column:
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    return F.trim(reduce(lambda form, pair: F.replace(form, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SPELLINGS.items(), padded))


def digest(text: Column) -> Column:
    """The SHA-256 of the canonical form; null if that is empty."""
    return F.sha2(F.nullif(canonical(text), F.lit("")).cast("binary"), 256)


def terms_digest(text: Column) -> Column:
    """The digest of a short licence from its terms on, whose holders need no line of their own; null for other texts."""
    terms = F.regexp_extract(_in_one_spelling(text), rf"^(?:\S+ ){{0,{HOLDER_WORDS}}}?((?:{OPENINGS}) .*)$", 1)
    return F.when(text.rlike("(?i)permission|redistribution"), F.sha2(F.nullif(terms, F.lit("")).cast("binary"), 256))


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, digest, license_id (of the whole text), notices (ids of single lines, sorted).

    `known` has license_id and text.
    """
    forms = F.explode(F.array(digest(F.col("text")), terms_digest(F.col("text"))))
    known = known.select(forms.alias("known"), "license_id").filter("known is not null")
    # Written first: Spark then knows that it is small, and leaves the documents where they are.
    known = saved(known.groupBy("known").agg(F.min("license_id").alias("license_id")), "known-licenses")
    terms = known.select(F.col("known").alias("known_terms"), F.col("license_id").alias("license_of_terms"))
    own = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), digest(F.col("text")).alias("digest"), terms_digest(F.col("text")).alias("terms"), "text")

    # Only a line with one of these words can be a licence notice of its own.
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[cs]e|copyright|permission|warrant|public domain"))
    noticed = own.select("doc_id", "text_hash", F.explode(lines).alias("line")).select("doc_id", "text_hash", digest(F.col("line")).alias("known"))
    notices = noticed.join(known, "known").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
    notices = notices.select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "notices")

    found = own.select("doc_id", "text_hash", "digest", "terms").join(known, F.col("digest") == F.col("known"), "left")
    found = found.join(terms, F.col("terms") == F.col("known_terms"), "left").withColumn("license_id", F.coalesce("license_id", "license_of_terms"))
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash"))
    none = F.array().cast("array<string>")
    return found.join(notices, same, "left").select("doc_id", "digest", "license_id", F.coalesce("notices", none).alias("notices"))


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN_LICENSES, "license_id string, text string")


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's canonical digest, and the known licences that it is or quotes in a line."""
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), known_licenses(spark))
