"""Secrets in documents, with a random forest that weeds out false positives.

Any run of letters, digits and ``+/_-`` with a digit in it may be a secret: a
key, a token, a password; or a phone number, an order number, an id.  So may
whatever is assigned to a name such as password or token.  A random forest tells them apart by length, changes between kinds of characters, how much
of the run dictionary words cover, what path or name it is attached to, and the
words around it.  It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.store import stage

# A value in quotes, or up to a space or the next name; punctuation that closes it is left out.
VALUE = (
    r"(?<=[=:]\s?[\"']?)(?<=(?i:password|passwd|passphrase|pwd|secret|token|key)[\"']?\s?[=:]{1,2}\s?[\"']?)"
    r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"'=]\S*?(?=[&,;]\w+[=:]|[.,;\"')\]}>]*+(?:\s|$)))"
)
RUN = VALUE + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}"
AROUND = 30
# Pieces of a text whose lengths are added up together.
BLOCK = 512
TRAINING_FINDINGS, DICTIONARY_WORDS = 20_000, 500
NUMBERS = ["length", "changes", "digits", "capitals", "covered", "attached"]


def candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets: ``doc_id``, ``start`` (from 0), ``found``, and up to 30 characters ``before`` and ``after``.

    Every occurrence is listed, as its surroundings may tell what it is.
    """

    # The text between the runs tells where they start; the last piece has no run after it.
    pieces = F.zip_with(F.split("text", RUN), F.regexp_extract_all("text", F.lit(RUN), F.lit(0)), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["found"]), F.lit(0))

    def total(numbers: Column, first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(numbers, first + 1, count), F.lit(0), lambda a, b: a + b)

    # Lengths are added up in blocks, so that a run's start takes few steps in a text with very many runs.
    cut = docs.select("doc_id", pieces.alias("pieces")).where(F.size("pieces") > 1)
    cut = cut.withColumn("sizes", F.transform("pieces", length))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("sizes") - 1) / BLOCK).cast("int")), lambda n: total(F.col("sizes"), n * BLOCK, F.lit(BLOCK)))
    # Only the ends of a piece can be near another run.
    ends = F.transform("pieces", lambda p: F.right(F.concat(F.right(p["gap"], F.lit(AROUND)), F.coalesce(p["found"], F.lit(""))), F.lit(AROUND)))
    begins = F.transform("pieces", lambda p: F.left(F.concat(p["gap"], F.left(F.coalesce(p["found"], F.lit("")), F.lit(AROUND))), F.lit(AROUND)))
    cut = cut.withColumns({"blocks": blocks, "ends": ends, "begins": begins})

    def place(piece: Column, n: Column) -> Column:
        gap, block = piece["gap"], F.floor(n / BLOCK).cast("int")
        earlier = F.slice("ends", F.greatest(n - AROUND, F.lit(0)) + 1, F.least(n, F.lit(AROUND)))
        later = F.slice("begins", n + 2, F.lit(AROUND))
        return F.struct(
            (total(F.col("blocks"), F.lit(0), block) + total(F.col("sizes"), block * BLOCK, n % BLOCK) + F.length(gap)).alias("start"),
            piece["found"].alias("found"),
            F.right(F.concat(F.array_join(earlier, ""), F.right(gap, F.lit(AROUND))), F.lit(AROUND)).alias("before"),
            F.left(F.array_join(later, ""), F.lit(AROUND)).alias("after"),
        )

    runs = F.filter(F.transform("pieces", place), lambda run: run["found"].isNotNull())
    return cut.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.*")


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: F.length(word) > 1)


def dictionary(findings: DataFrame) -> list[str]:
    """The words seen most around findings, of four letters or more."""
    words = findings.select(F.explode(F.concat(_words("before"), _words("after"))).alias("word")).where("length(word) > 3")
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(runs: DataFrame, known: list[str]) -> DataFrame:
    """Numbers about each run, and the words around it as ``near``."""
    length = F.length("found")
    covered = F.aggregate(
        F.array(*map(F.lit, known)).cast("array<string>"),
        F.lit(0),
        lambda total, word: total + F.when(F.contains(F.lower("found"), word), F.length(word)).otherwise(0),
    )
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return runs.withColumns(
        {
            "length": length.cast("double"),
            "changes": F.regexp_count("found", F.lit(change)) / length,
            "digits": F.regexp_count("found", F.lit("[0-9]")) / length,
            "capitals": F.regexp_count("found", F.lit("[A-Z]")) / length,
            "covered": F.least(covered / length, F.lit(1.0)),
            # What the run hangs on: a name with = or :, a path or address, or nothing.
            "attached": F.when(F.col("before").rlike(r"[=:]\s*[\"']?$"), 2.0).when(F.col("before").rlike(r"[/.@#?&]$"), 1.0).otherwise(0.0),
            "near": F.concat(
                F.transform(F.slice(F.reverse(_words("before")), 1, 2), lambda w: F.concat(F.lit("<"), w)),
                F.transform(F.slice(_words("after"), 1, 1), lambda w: F.concat(F.lit(">"), w)),
            ),
        }
    )


def fit(findings: DataFrame) -> tuple[list[str], PipelineModel] | None:
    """Dictionary and forest from up to ``TRAINING_FINDINGS`` labelled findings, or nothing if there is only one label.

    ``findings`` has the columns of ``candidates`` and ``secret``, 1 or 0.
    """
    picked = findings.where("secret is not null").orderBy(F.xxhash64("found", "before"), "found").limit(TRAINING_FINDINGS)
    picked = stage(picked, "findings")
    if picked.select("secret").distinct().count() < 2:
        return None
    known = dictionary(picked)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=20, maxDepth=8, seed=1)
    steps = [
        HashingTF(inputCol="near", outputCol="hashed", numFeatures=128, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
        forest,
    ]
    return known, Pipeline(stages=steps).fit(with_features(picked, known))


def find_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Likely secrets: ``doc_id``, ``start``, ``n_chars``, ``digest`` (SHA-256) and ``probability`` of one half or more.

    The secrets themselves are not repeated.  Null and blank texts have none.
    Findings of one label only teach nothing; then every candidate is returned, with a null probability.
    """
    runs = candidates(docs)
    model = fit(findings)
    if model:
        known, forest = model
        runs = forest.transform(with_features(runs, known)).withColumn("likely", vector_to_array("probability")[1])
    else:
        runs = runs.withColumn("likely", F.lit(None).cast("double"))
    return runs.where("coalesce(likely, 1) >= 0.5").select(
        "doc_id", "start", F.length("found").alias("n_chars"), F.sha2("found", 256).alias("digest"), F.col("likely").alias("probability")
    )
