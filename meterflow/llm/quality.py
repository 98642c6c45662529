"""Quality classifier trained on weak labels.

Several heuristics vote against a document: for shouting, doubled symbols,
words said twice in a row, loose symbols, few distinct words, and abusive words.
The abusive word stems are learned from documents labelled toxic.  The votes
overlap and none is always right, so expectation-maximisation estimates from how
they occur together how often each one fires on good and on bad documents, and
with that how likely each document is to be bad.  Labelled documents take part
with their known side, which keeps the two from drifting.

These posterior labels train a logistic scorer over hashed features, which are a
document's word stems and its rounded statistics.  The scorer decides.

Votes are counted over all documents.  The scorer is fitted on a sample of
``TRAINING_DOCUMENTS`` and the abusive stems on ``LABELLED_DOCUMENTS``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package
from meterflow.sources.store import stage

TRAINING_DOCUMENTS, LABELLED_DOCUMENTS = 20_000, 10_000
FEATURES = 1 << 17
# The training sample has a fixed size, and so its tasks a fixed number: each sends vectors of all weights.
TRAINING_TASKS = 8
STEM, LONGEST_STEM = 4, 8
ROUNDS = 50
# Prior belief that a vote falls on a good document, and how many corpora of evidence it is worth.
FALSE_VOTES, BELIEF = 0.001, 10
WORD, DOUBLED = re.compile(r"[^\W\d_]+"), re.compile(r"([^\w\s])\1")


def stems(text: str) -> set[str]:
    """First letters of a text's words."""
    return {word[:STEM] for word in WORD.findall(text.lower())}


def statistics(text: str) -> tuple[float, ...]:
    """Shares of words in capitals, with doubled symbols, equal to the one before, starting with a symbol, and repeated."""
    words = text.split()
    n = len(words)
    if not n:
        return 0.0, 0.0, 0.0, 0.0, 0.0
    return (
        sum(map(str.isupper, words)) / n,
        len(DOUBLED.findall(text)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(not word[0].isalnum() for word in words) / n,
        1 - len(set(words)) / n,
    )


# A share above its limit is a vote; no prose comes near these.  Under ten words shares say little.
LIMITS = (0.3, 0.2, 0.3, 0.35, 0.7)
VOTERS = len(LIMITS) + 2


def abusive_words(text: str, found: set[str], abusive: frozenset[str]) -> int:
    """Different words of a text that start with an abusive stem."""
    near = found & {stem[:STEM] for stem in abusive}
    if not near:
        return 0
    words = {word for word in WORD.findall(text.lower()) if word[:STEM] in near}
    return sum(any(word[:n] in abusive for n in range(STEM, LONGEST_STEM + 1)) for word in words)


def votes(text: str, shares: tuple[float, ...], found: set[str], abusive: frozenset[str]) -> int:
    """The heuristics that vote against a document, as bits."""
    fires = [share > limit and len(text) > 50 for share, limit in zip(shares, LIMITS)]
    hits = abusive_words(text, found, abusive)
    return sum(1 << n for n, fire in enumerate([*fires, hits > 0, hits > 1]) if fire)


def hashed(shares: tuple[float, ...], found: set[str], vote: int) -> np.ndarray:
    """Numbers of a document's features."""
    named = [f"{n} {round(share * 10)}" for n, share in enumerate(shares)] + [f"vote {n}" for n in range(VOTERS) if vote >> n & 1]
    return np.unique([xxhash.xxh3_64_intdigest(name) % FEATURES for name in [*found, *named]])


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``bad`` (toxic or of low quality) of up to ``LABELLED_DOCUMENTS`` labelled documents.

    Of texts whose three lowest word hashes agree, which are mostly copies, one stands for all.
    """
    known = labels.where("doc_id is not null and toxic is not null and quality is not null").select(
        F.col("doc_id").alias("labelled"), "toxic", ((F.col("toxic") > 0) | (F.col("quality") < 1)).alias("bad")
    )
    known = known.orderBy(F.xxhash64("labelled"), "labelled").limit(LABELLED_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
    hashes = F.transform(F.array_distinct(F.split("text", r"\s+")), lambda word: F.xxhash64(word))
    return texts.withColumn("sketch", F.slice(F.array_sort(hashes), 1, 3)).dropDuplicates(["sketch", "bad"]).select("text", "toxic", "bad")


def abusive_stems(labelled: DataFrame) -> frozenset[str]:
    """Word stems, of 4 to 8 letters, of toxic documents that others hardly ever have.

    A stem that is in few toxic documents must be in no others at all.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(WORD.findall((text or "").lower())) for text in batch["text"]]
            # The empty stem counts the documents.
            found = [{word[:n] for word in each for n in range(STEM, LONGEST_STEM + 1) if n <= len(word)} | {""} for each in words]
            yield pd.DataFrame({"toxic": batch["toxic"].repeat([len(f) for f in found]).to_numpy(), "stem": [s for f in found for s in f]})

    toxic = (F.col("toxic") > 0).cast("int")
    counts = labelled.select("text", "toxic").mapInPandas(listed, "toxic int, stem string").groupBy("stem")
    counts = stage(counts.agg(F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good")).where("bad > 2 or stem = ''"), "stems")
    total = counts.where("stem = ''").first()
    if not total or not total["bad"]:
        return frozenset()
    share = F.col("bad") / total["bad"]
    odds = share / ((F.col("good") + 0.5) / max(1, total["good"]))
    telling = ((share > 0.01) & (F.col("good") == 0)) | ((share > 0.04) & (odds > 100))
    return frozenset(r["stem"] for r in counts.where(telling & (F.col("stem") != "")).select("stem").collect())


def posteriors(counts: dict[int, int], known: dict[tuple[int, bool], int]) -> dict[int, float]:
    """How likely a document with each combination of votes is to be bad, by expectation-maximisation.

    ``counts`` has the documents by votes, ``known`` labelled ones by votes and side.
    """
    if not counts:
        return {}
    patterns = np.array([[vote >> n & 1 for n in range(VOTERS)] for vote in counts])
    sizes = np.array(list(counts.values()), float)
    sides = [np.array([known.get((vote, side), 0) for vote in counts], float) for side in (True, False)]
    bad = np.where(patterns.any(axis=1), 0.9, 0.05)
    for _ in range(ROUNDS):
        logs = []
        for share, labelled, belief in zip((bad, 1 - bad), sides, (0, BELIEF * sizes.sum())):
            # Labelled documents weigh as much as all others together.
            weight = sizes * share + labelled * (sizes.sum() / max(1, sum(known.values())))
            fires = (weight @ patterns + 0.01 + belief * FALSE_VOTES) / (weight.sum() + 1 + belief)
            logs.append(np.log(weight.sum() + 1e-9) + patterns @ np.log(fires) + (1 - patterns) @ np.log1p(-fires))
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(counts, bad.tolist()))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[frozenset[str], np.ndarray, float]:
    """Abusive stems, feature weights and intercept of a scorer for these documents."""
    # Imported here, so that tasks that only score texts go without.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import SparseVector, VectorUDT

    ship_package(docs.sparkSession)
    labelled = stage(labelled_texts(docs, labels), "labelled")
    abusive = abusive_stems(labelled)

    @F.pandas_udf("int")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t, statistics(t), stems(t), abusive) for t in texts.fillna("")], dtype="int32")

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts.fillna(""):
            shares, found = statistics(text), stems(text)
            out.append(hashed(shares, found, votes(text, shares, found, abusive)).astype(np.int32))
        return pd.Series(out, dtype=object)

    counts = dict(docs.select(voted("text").alias("votes")).groupBy("votes").count().collect())
    known = labelled.select(voted("text").alias("votes"), "bad").groupBy("votes", "bad").count().collect()
    likely = posteriors(counts, {(r["votes"], r["bad"]): r["count"] for r in known})
    total = sum(counts.values())
    if max(likely.values(), default=0) < 0.5 or min(likely.values()) >= 0.5:
        return abusive, np.zeros(FEATURES), 1.0
    bad = F.element_at(F.create_map(*[F.lit(x) for pair in likely.items() for x in pair]), voted("text"))
    picked = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < TRAINING_DOCUMENTS / total * (1 << 30))
    vector = F.udf(lambda found: SparseVector(FEATURES, found, [1.0] * len(found)), VectorUDT())
    # Each document counts once as good and once as bad, by its posterior.
    rows = picked.select(vector(features("text")).alias("features"), bad.alias("bad"))
    sides = F.expr("array(struct(0D as label, bad as weight), struct(1D as label, 1 - bad as weight))")
    rows = rows.select("features", F.explode(sides).alias("side")).select("features", "side.label", "side.weight").where("weight > 0.001")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False)
    model = model.fit(stage(rows, "training").coalesce(TRAINING_TASKS))
    return abusive, model.coefficients.toArray(), model.intercept


def quality(text: Column, model: tuple[frozenset[str], np.ndarray, float]) -> Column:
    """Probability that a text is good."""
    abusive, weights, intercept = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts.fillna(""):
            shares, found = statistics(text), stems(text)
            out.append(intercept + weights[hashed(shares, found, votes(text, shares, found, abusive))].sum())
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))), dtype=float)

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``keep`` of every document, one row for each input row.

    A null or blank text has nothing against it and is scored like any other.
    Without any bad documents, all are kept.
    """
    scored = docs.select("doc_id", quality(docs["text"], fit(docs, labels)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the scorer keeps."""
    return docs.where(quality(docs["text"], fit(docs, labels)) >= 0.5)
