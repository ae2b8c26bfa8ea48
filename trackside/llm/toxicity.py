"""Toxicity of whole texts: a learned lexicon, found in spite of misspellings and judged in context.

The lexicon comes from labelled documents: words that stand in toxic documents
and hardly ever in others, and stems where several words share one.  A text's words
are matched against it with one error at most (`lexicon_trie`).  A misspelled term
counts like the term, so labelled documents need not show every misspelling; words
that other documents use are no misspellings, however near a term they are.  The words
around a match separate abuse from quotation: a match inside quotation marks is
counted apart from one that is not, and matches close together count as a
cluster.  A logistic regression over these sums gives the score, so how much
quoted or clustered terms matter follows from the labels.

Learning uses a bounded sample of labelled rows (`SAMPLE_ROWS`); scoring reads
every word of every text.

Defined cases: a null or empty text has no matches and gets the score of such
texts; labels that are null, or that name no document, are ignored; a document
with several labels counts once for each different one; without labels of both kinds, nothing
can be learned and every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.lexicon_trie import LexiconTrie
from trackside.llm.logistic import fit_logistic
from trackside.llm.tables import fold, read_table, saved, text_function

#: Labelled documents to learn from, at most (chosen by a hash of their ids).
SAMPLE_ROWS = 20_000
#: Toxic documents that a term must stand in, and the share of its documents that must be toxic.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.9
STEM_LENGTHS = range(4, 9)
#: Words on each side of a match that make up its context.
CONTEXT = 8
TOXIC_FROM = 0.3
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”„«»]")
FEATURES = ["abuse", "quoted", "cluster"]
#: Words a worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000


@dataclass
class ToxicityModel:
    """Lexicon (term -> weight; a stem ends in *) and the weights of FEATURES, the constant first.

    Entries in `exact` have no misspellings; those of weight 0 are ordinary words near a term.
    """

    lexicon: dict[str, float]
    weights: np.ndarray
    exact: frozenset[str] = frozenset()

    def __post_init__(self):
        self._trie, self._known = None, {}

    def __getstate__(self):
        return {"lexicon": self.lexicon, "weights": self.weights, "exact": self.exact}

    def __setstate__(self, state):
        self.__init__(**state)

    def _matches(self, words: set[str]) -> dict[str, float]:
        if self._trie is None:
            self._trie = LexiconTrie(self.lexicon, exact=self.exact)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known, match = self._known, self._trie.match
        for word in words:
            if word not in known:
                known[word] = (match(word) or (0.0,))[0]
        return {word: known[word] for word in words if known[word]}

    def features(self, text: str | None) -> list[float]:
        """The sums named in FEATURES; each different word counts once for each of them."""
        lowered = (text or "").lower()
        matches = self._matches(set(WORD.findall(lowered)))
        if not matches:
            return [0.0] * len(FEATURES)
        marks = [mark.start() for mark in QUOTES.finditer(lowered)]
        plain, quoted, places = {}, {}, []
        for place, found in enumerate(WORD.finditer(lowered)):
            word = found[0]
            if word in matches:
                if marks and self._is_quoted(lowered, marks, found.start(), found.end()):
                    quoted[word] = matches[word]
                else:
                    plain[word] = matches[word]
                    places.append(place)
        close = sum(later - earlier <= CONTEXT for earlier, later in zip(places, places[1:]))
        return [sum(plain.values()), sum(quoted.values()), math.log1p(close)]

    @staticmethod
    def _is_quoted(text: str, marks: list[int], start: int, end: int) -> bool:
        """Whether an opening and a closing mark enclose the match within its context."""
        upto = int(np.searchsorted(marks, start))
        if upto % 2 == 0 or upto == len(marks):
            return False
        around = (marks[upto - 1], start), (end, marks[upto])
        return all(len(list(islice(WORD.finditer(text, *side), CONTEXT + 1))) <= CONTEXT for side in around)

    def score(self, text: str | None) -> float:
        total = self.weights[0] + float(np.dot(self.weights[1:], self.features(text)))
        return 1 / (1 + math.exp(-min(max(total, -30), 30)))


def learn_lexicon(examples: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Terms of toxic documents from `examples` (text, toxic), with their log odds, and what must be spelled exactly."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    stem = lambda word, n: F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*")))
    forms = F.flatten(F.transform(words, lambda word: F.array(word, *[stem(word, n) for n in STEM_LENGTHS])))
    terms = (
        examples.select("toxic", F.explode(F.array_distinct(forms)).alias("term"))
        .filter("term is not null")
        .groupBy("term")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        .filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))
        .toPandas()
    )
    totals = examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    odds = lambda toxic, clean: math.log((toxic + 0.5) / (totals[0] + 1)) - math.log((clean + 0.5) / (totals[1] + 1))
    found = {row.term: odds(row.toxic, row.clean) for row in terms.itertuples()}
    toxic = dict(zip(terms["term"], terms["toxic"].tolist()))
    # A stem is kept for the documents that no single longer entry accounts for.
    longer: dict[str, int] = {}
    for term, n_toxic in toxic.items():
        for n in STEM_LENGTHS:
            if n < len(term.rstrip("*")):
                longer[f"{term[:n]}*"] = max(longer.get(f"{term[:n]}*", 0), n_toxic)
    lexicon = {
        term: weight for term, weight in found.items()
        if not term.endswith("*") or toxic[term] - longer.get(term, 0) >= LEAST_DOCUMENTS
    }
    return with_ordinary_words(examples, lexicon, toxic)


def with_ordinary_words(
    examples: DataFrame, lexicon: dict[str, float], toxic: dict[str, int]
) -> tuple[dict[str, float], frozenset[str]]:
    """Adds the words near a term that other documents use, with weight 0; also gives what must be spelled exactly.

    Where many words near a term stand in a single document each, as in a family of
    similar words, more of them are still to come: such a term has to be spelled exactly.
    """
    terms = list(lexicon)
    trie = LexiconTrie({term: float(i) for i, term in enumerate(terms)})

    def misspelled(text: str) -> list[str]:
        return [word for word in set(WORD.findall(text.lower())) if (match := trie.match(word)) and match[1]]

    words = examples.select("toxic", F.explode(text_function(misspelled, "array<string>")(F.col("text"))).alias("word"))
    words = words.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    words = words.filter(F.col("toxic") < LEAST_SHARE * (F.col("toxic") + F.col("clean"))).toPandas()
    single = Counter(
        terms[i] for row in words.itertuples() if row.toxic + row.clean == 1 for i in {int(-i) for _, i in trie.near(row.word)}
    )
    exact = {term for term, n in single.items() if n > (1 - LEAST_SHARE) * toxic[term]}
    return {**dict.fromkeys(words["word"], 0.0), **lexicon}, frozenset(exact | set(words["word"]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from the documents that `labels` (doc_id, toxic) marks 0 or 1."""
    marks = labels.filter("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    share = min(1.0, sample_rows / max(marks.count(), 1))
    marks = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Copies of one text would make each of its words look like a term.
    examples = documents.select("doc_id", "text").join(marks, "doc_id").select("text", "toxic").distinct()
    examples = saved(examples, "toxicity-examples")
    kinds = examples.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if kinds[1] in (0, kinds[0]):
        likely = min(max(kinds[1] / max(kinds[0], 1), 1e-9), 1 - 1e-9)
        return ToxicityModel({}, np.array([math.log(likely / (1 - likely)), *[0.0] * len(FEATURES)]))
    lexicon, exact = learn_lexicon(examples)
    model = ToxicityModel(lexicon, np.zeros(len(FEATURES) + 1), exact)
    features = text_function(model.features, "array<double>")
    rows = examples.select("toxic", features(F.col("text")).alias("features")).toPandas()
    model.weights = fit_logistic(np.array(rows["features"].tolist()), rows["toxic"].to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    return text_function(model.score, "double")(text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score; a quarter of the labels (`held_out`) is kept from learning."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 4) == 2
    model = fit_toxicity(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
