"""Quality rules for documents and for the hosts that they come from.

Each document is measured by simple rules: how many words it has, how many of
them stand in repeated passages, how many lines repeat, how many symbols stand
among its characters.  A host whose documents fail the rules again and again is
not trusted with the rest of them either.

A small host's failure rate says little, so each rate is shrunk towards the rate
of all hosts: a beta prior is fitted to the hosts' rates (by their mean and
spread), and a host is rejected if its shrunk rate is above `HOST_LIMIT`.

Defined cases: a null or blank text has no words and fails; documents without a
source count as one host; repeated documents are judged row by row; with fewer
than two hosts, hosts of equal rates or of one document each, the prior weighs `LEAST_PRIOR` documents.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.tables import read_table, saved, text_function

LEAST_WORDS = 50
#: Percent of a text's words that may stand in repeated three-word passages.
MOST_REPEATED = 50
#: Symbols for 100 word characters, and percent of lines, from which a rule fails for the host.
MOST_SYMBOLS, MOST_EQUAL_LINES = 10, 30
#: Share of failing documents above which a host is rejected.
HOST_LIMIT = 0.5
LEAST_PRIOR = 2.0
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: str) -> list[int]:
    """MEASURES of a whole text, and its number of lines with a word.

    Words are separated by ASCII white space.  A line counts as repeated if an
    earlier one equals it; a word, if it stands in three words that occur twice.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        often, covered = {triple for triple, n in Counter(triples).items() if n > 1}, 0
        for place, triple in enumerate(triples):
            if triple in often:
                repeated += place + 3 - max(covered, place)
                covered = place + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(text.count(space) for space in " \t\n\v\f\r")
    return [
        len(words), len(text) - spaces, sum(text.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)), repeated, len(lines),
    ]


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Per host of `judged` (host, failed): n_documents, failure_rate (shrunk), trusted."""
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    all_hosts = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    )
    # A rate varies by chance as well; the rest is how much the hosts differ.
    chance = F.col("mean") * (1 - F.col("mean"))
    # Hosts of one document each show nothing of it.
    differ = F.try_divide(F.col("spread") - chance * F.col("noise"), 1 - F.col("noise"))
    size = F.when(differ > 0, chance / differ - 1)
    prior = all_hosts.select("mean", F.greatest(F.coalesce(size, F.lit(LEAST_PRIOR)), F.lit(LEAST_PRIOR)).alias("size")).first()
    mean, size = (prior["mean"] or 0.0), prior["size"]
    shrunk = (F.col("bad") + mean * size) / (F.col("n") + size)
    return hosts.select("host", F.col("n").alias("n_documents"), shrunk.alias("failure_rate"), (shrunk <= HOST_LIMIT).alias("trusted"))


def judge_documents(documents: DataFrame, host: Column) -> DataFrame:
    """Per document: doc_id, host, MEASURES, base_failed, failed (any rule), failure_rate of its host, kept."""
    found = text_function(measure, "array<long>")(F.col("text"))
    measured = documents.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"), found.alias("found"))
    measured = measured.select("doc_id", "host", *[F.col("found")[i].alias(name) for i, name in enumerate([*MEASURES, "n_lines"])])
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars")
    lines = 100 * F.col("n_dup_lines") > MOST_EQUAL_LINES * F.col("n_lines")
    judged = saved(measured.withColumn("base_failed", base).withColumn("failed", base | symbols | lines), "document-rules")
    verdicts = host_verdicts(judged)
    return judged.join(verdicts, "host").withColumn("kept", ~F.col("base_failed") & F.col("trusted"))


def document_and_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measures, and whether it and its source are good enough to keep."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), F.col("source"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "failed", "failure_rate")
