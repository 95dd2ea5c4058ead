"""Score texts for toxicity with gradient-boosted trees over dense features.

The features are rates, so they mean the same for a line and for a book: how often words of
a lexicon occur, how near they stand to a second-person pronoun, capitals, punctuation and
obfuscated spellings. The lexicon is learned: words and word beginnings (which carry over
to inflected forms) that are far more frequent in texts labelled toxic. Trees are fitted on
one part of the labelled texts and their scores are calibrated by isotonic regression
on another, so a score is a probability.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.llm.common import text_of, with_columns_last
from lapframe.warehouse.storage import freeze

#: Labelled texts used for learning; beyond that many, the smallest hashes of their ids are taken.
MAX_TRAINING_TEXTS = 12_000
#: Terms kept in the lexicon, the surest first.
MAX_LEXICON = 4_000

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ya u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tuyo usted ustedes".split()
)
#: Characters that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans("0134579@$!", "oieastgasi")

_TOKEN = re.compile(r"[\w@$*!']+")
_CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")
_DISGUISED = re.compile(r"[^\W\d_][@$*!013457]+[^\W\d_]")
FEATURES = [
    "strong_rate", "weak_rate", "distinct_hits", "most_surprising", "near_second_person",
    "second_person_rate", "capital_share", "shouted_rate", "exclamation_rate", "punctuation_share", "disguised_rate",
]


def terms_of(word: str) -> list[str]:
    """The word and its beginnings of four and five letters, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in (4, 5) if len(word) > n)]


def plain(token: str) -> str:
    """Lower case, with disguised letters put back."""
    word = token.lower().strip("'!*")
    return word if word.isalpha() else word.translate(LOOKALIKES).replace("*", "")


def features_of(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all 0 for an empty one."""
    tokens = _TOKEN.findall(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    strong = weak = near = second = shouted = disguised = 0
    seen: dict[str, float] = {}
    last_second, waiting = -99, []
    known: dict[str, float] = {}
    for i, token in enumerate(tokens):
        weight = known.get(token)
        if weight is None:
            word = plain(token)
            weight = max(lexicon.get(t, 0.0) for t in terms_of(word)) if word else 0.0
            known[token] = weight = -1.0 if word in SECOND_PERSON else weight
        if len(token) > 2 and token.isupper():
            shouted += 1
        if weight < 0:
            second += 1
            last_second = i
            near += sum(i - j <= 5 for j in waiting)
            waiting = []
        elif weight > 0:
            strong += weight >= 3
            weak += weight < 3
            seen[token.lower()] = weight
            if i - last_second <= 5:
                near += 1
            else:
                waiting = [*waiting[-4:], i]
            disguised += not token.isalpha() and bool(_DISGUISED.search(token))
    n, letters = len(tokens), max(1, len(text))
    return [
        strong / n, weak / n, float(min(len(seen), 20)), max(seen.values(), default=0.0), near / n, second / n,
        len(_CAPITAL.findall(text)) / letters, shouted / n, text.count("!") / n,
        sum(map(text.count, ".,;:!?")) / letters, disguised / n,
    ]


def with_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows with ``features``, a vector measured from the column ``text``."""

    @F.pandas_udf("array<double>")
    def measure(column: pd.Series) -> pd.Series:
        return column.map(lambda text: features_of(text, lexicon))

    return texts.withColumn("features", array_to_vector(measure("text")))


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Terms that are at least five times as frequent in texts labelled toxic, with the log of that ratio.

    Each text counts a term once, and a term needs three toxic texts. The bound on the training
    texts and ``MAX_LEXICON`` bound what reaches the driver.
    """

    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({x for w in set(map(plain, _TOKEN.findall(t))) if w for x in terms_of(w)}))

    totals = training.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = totals["toxic"] or 0, totals["clean"] or 0
    counts = (
        training.select("label", F.explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    ratio = F.ln(((F.col("toxic") + 0.1) / (toxic + 0.2)) / ((F.col("clean") + 0.1) / (clean + 0.2)))
    found = (
        counts.filter("toxic >= 3")
        .select("term", "toxic", ratio.alias("ratio"))
        .filter(F.col("ratio") >= 1.6)
        .orderBy(F.desc(F.col("toxic") * F.col("ratio")), "term")
        .limit(MAX_LEXICON)
    )
    return {r["term"]: r["ratio"] for r in found.collect()}


class ToxicityModel:
    """A fitted lexicon, trees and calibration.

    ``labels`` has ``id`` and ``label`` (0 or 1, other rows are left out), ``texts`` has ``id`` and ``text``. At most
    ``max_texts`` labels are used, chosen by a hash of the id before any text is read. Without both
    labels among them there is nothing to learn, and every text scores the share of toxic labels.
    """

    def __init__(self, labels: DataFrame, texts: DataFrame, max_texts: int = MAX_TRAINING_TEXTS):
        self.lexicon: dict[str, float] = {}
        self.trees = self.calibration = None
        draw = F.xxhash64(F.col("id"), F.lit("training")).alias("draw")
        usable = labels.filter("label in (0, 1) and id is not null").groupBy("id").agg(F.max("label").cast("double").alias("label"))
        chosen = freeze(usable.select("id", "label", draw).orderBy("draw").limit(max_texts))
        sample = freeze(texts.join(F.broadcast(chosen), "id").select("draw", "label", text_of().alias("text")))
        share = sample.agg(F.avg("label")).first()[0]
        self.share = float(share or 0.0)
        if not 0 < self.share < 1:
            return
        fit, held = F.pmod("draw", F.lit(3)) != 0, F.pmod("draw", F.lit(3)) == 0
        # A lexicon flatters the texts that it was learned from, so the trees and the calibration see others.
        half = F.pmod("draw", F.lit(2)) == 0
        self.lexicon = learn_lexicon(sample.filter(half))
        measured = freeze(
            with_features(sample.filter(~half), self.lexicon).select("draw", "label", "features").coalesce(8)
        )
        seen = measured.filter(fit).agg(F.min("label"), F.max("label")).first()
        if seen[0] == seen[1]:
            return
        self.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(measured.filter(fit))
        scored = self._raw(measured.filter(held)).select(F.col("raw"), "label")
        if scored.agg(F.countDistinct("label")).first()[0] == 2:
            self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)

    def _raw(self, measured: DataFrame) -> DataFrame:
        return self.trees.transform(measured).withColumn("raw", vector_to_array("probability")[1])

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """All rows and columns with ``score`` (0 to 1); a NULL text scores as the empty text."""
        read = documents.select(F.struct("*").alias("row"), text_of(text_column).alias("text"))
        if self.trees is None:
            return with_columns_last(read, "row", score=F.lit(self.share))
        scored = self._raw(with_features(read, self.lexicon)).select("row", "raw")
        score = F.col("raw")
        if self.calibration is not None:
            scored = self.calibration.transform(scored)
            # Isotonic steps make ties; a small part of the trees' own score keeps the order.
            score = 0.999 * F.col("prediction") + 0.001 * F.col("raw")
        return with_columns_last(scored, "row", score=score)
