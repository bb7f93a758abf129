"""Find leaked secrets, with a random forest that removes false alarms.

A candidate is every value assigned to a credential word, every password in a
URL and every key of an issued form, whatever its length and signs, and any
other long run of letters, digits and a few signs that holds a digit.  Most of
those are harmless: addresses, card and phone numbers, versions.  Each
candidate gets features of its length, its changes between letters and digits,
the share that ordinary words cover, the path it comes from and the words next
to it.  A forest trained on labelled findings decides.

Everything runs as DataFrame expressions and MLlib; texts are read once, in
place, and only candidates are compared or shuffled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudspark.llm.columns import col, read, text_or_empty
from fraudspark.session import materialize

LEAST_LENGTH = 12
#: Findings of each label that the forest learns from.
FINDINGS_PER_LABEL = 10_000
TREES, DEPTH = 40, 8
THRESHOLD = 0.5

#: Runs of token characters with a digit, from the first character on.
CANDIDATE = r"(?<![A-Za-z0-9_+/@.\-])[A-Za-z_+/@.\-]*+[0-9][A-Za-z0-9_+/@.\-]*+"
#: Words that name a credential in the text before it.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth|bearer"
#: Ordinary words found inside harmless identifiers.
ORDINARY_WORDS = "example|sample|test|dummy|mail|user|name|info|admin|home|page|file|version|com|org|net"
#: Paths whose secrets are mostly made up.
HARMLESS_PATHS = "test|example|sample|doc|fixture|mock"

#: Forms that settle what a finding is, for labelling without a person.
#: Issued keys, and values assigned to a credential.
ISSUED_KEY = r"AKIA[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{20,}"
CERTAIN_SECRETS = rf"^({ISSUED_KEY})$"
ASSIGNED_VALUE = rf"(?i)({CREDENTIAL_WORDS})\W{{0,4}}$"
URL_PASSWORD = r"//[^\s:/@]*:$"
#: Mail and network addresses, numbers and dates.
CERTAINLY_HARMLESS = r"@|^[0-9.+/\-]+$"
#: What stands in place of a secret: nothing, masks, variables and calls.
PLACEHOLDER = (r"(?i)^(none|null|nil|true|false|undefined|\*+|x+|\$\{.*\}?|\$[A-Z_]+|<.*>?|\{\{.*"
               r"|[a-z_][\w.]*[(\[].*)$")

#: Secrets told by their place or form: what leads to the value, and the value.
#: A quoted value ends at its quote, another one at a space.
_QUOTED = "|".join(rf"(?<={q})(?:[^{q}\\\n]|\\.)++(?={q})" for q in "\"'`")
#: First letters of the credential words, which spare most places the full comparison.
_INITIALS = "".join(w[0] + w[0].upper() for w in CREDENTIAL_WORDS.split("|"))
NAMED_VALUES = (
    rf"((?=[{_INITIALS}])(?i:(?!authors?\b)(?:{CREDENTIAL_WORDS}))"
    rf"[\w\-]{{0,20}}[\"'`\]]{{0,2}}\s{{0,4}}"
    rf"(?:=>|:=|=|:)\s{{0,4}}(?:(?i:bearer|basic|token)\s{{1,4}})?[\"'`]?)({_QUOTED}|[^\s\"'`]++)",
    r"((?<![\w.%+\-])(?:[A-Za-z][A-Za-z0-9+.\-]*+://)?[\w.%+\-]*+:)([^\s:/@]++)(?=@[\w\[])",
    rf"((?<![A-Za-z0-9]))({ISSUED_KEY})(?![A-Za-z0-9])")

FEATURES = ("length", "digit_share", "upper_share", "transitions", "distinct_share",
            "ordinary_share", "harmless_path", "names_credential", "assigned", "quoted",
            "in_url", "issued_form")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str | None = "source") -> DataFrame:
    """One row per document and distinct candidate, at the first place that
    names it a secret or else at its first place.

    Returns ``id``, ``candidate``, ``position`` (characters before it),
    ``places`` and the features.  A NULL text has no candidates."""
    path = F.coalesce(col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    found = docs.select(col(id_col).alias("id"), path.alias("path"),
                        text_or_empty(text_col).alias("text"))
    found = found.withColumn("rest", F.col("text"))
    for i, pattern in enumerate(NAMED_VALUES):
        leads, values = (F.regexp_extract_all("rest", F.lit(pattern), F.lit(k)) for k in (1, 2))
        found = found.withColumn(f"named{i}", _once(F.zip_with(leads, values, _finding))) \
            .withColumn("rest", _once(F.regexp_replace("rest", pattern, "$1 ")))
    runs = F.filter(F.regexp_extract_all("rest", F.lit(CANDIDATE), F.lit(0)),
                    lambda c: F.length(c) >= LEAST_LENGTH)
    every = F.concat(*[f"named{i}" for i in range(len(NAMED_VALUES))],
                     F.transform(runs, lambda c: _finding(F.lit(""), c)))
    ordered = found.withColumn("found", _once(F.array_sort(F.transform(
        F.filter(every, lambda f: f["value"] != ""),
        lambda f, i: F.struct(f["value"].alias("value"), i.alias("at"), f["lead"].alias("lead")))))) \
        .where(F.size("found") > 0)
    # Equal values now stand together, the first place in front.
    distinct = ordered.withColumn("firsts", _once(F.filter(
        F.transform("found", lambda f, i: F.struct(
            f["value"].alias("value"), f["lead"].alias("lead"), i.alias("start"))),
        lambda f: ~F.get("found", f["start"] - 1)["value"].eqNullSafe(f["value"]))))
    # Everything that needs the text happens here: only small values leave its row.
    located = distinct.withColumn("places", _once(F.transform("firsts", lambda f, i: F.struct(
        f["value"].alias("candidate"),
        (F.greatest(F.position(F.concat(f["lead"], f["value"]), F.col("text")) + F.length(f["lead"]), F.lit(1)) - 1)
        .alias("position"),
        (F.coalesce(F.get("firsts", i + 1)["start"], F.size("found")) - f["start"])
        .alias("places")))))
    around = located.select("id", "path", F.inline(F.transform("places", lambda f: F.struct(
        f["candidate"].alias("candidate"), f["position"].cast("long").alias("position"),
        f["places"].cast("long").alias("places"),
        F.substring("text", F.greatest(f["position"] - 23, F.lit(1)),
                    F.least(f["position"], F.lit(24))).alias("before")))))
    return around.select("id", "candidate", "position", "places", "before", *_features())


def _once(value: Column) -> Column:
    """The value, which Spark would otherwise compute again wherever it is used."""
    return F.explode(F.array(value))


def _finding(lead: Column, value: Column) -> Column:
    """A value without the signs that end a sentence or statement, unless quoted."""
    bare = F.regexp_replace(value, r"[.,;]+$", "")
    return F.struct(lead.alias("lead"), F.when(lead.rlike("[\"'`]$"), value).otherwise(bare)
                    .alias("value"))


def _share(pattern: str, length: Column) -> Column:
    kept = F.length(F.regexp_replace("candidate", pattern, ""))
    return (length - kept) / F.greatest(length, F.lit(1))


def _features() -> list[Column]:
    length = F.length("candidate")
    runs = F.regexp_count("candidate", F.lit("[0-9]+|[a-z]+|[A-Z]+"))
    characters = F.size(F.array_distinct(F.split("candidate", "")))
    values = {
        "length": length,
        "digit_share": _share("[0-9]", length),
        "upper_share": _share("[A-Z]", length),
        "transitions": (runs - 1) / F.greatest(length, F.lit(1)),
        "distinct_share": characters / F.greatest(length, F.lit(1)),
        "ordinary_share": _share(f"(?i){ORDINARY_WORDS}", length),
        "harmless_path": F.col("path").rlike(f"(?i){HARMLESS_PATHS}"),
        "names_credential": F.col("before").rlike(f"(?i){CREDENTIAL_WORDS}"),
        "assigned": F.col("before").rlike(r"[=:]\W{0,2}$"),
        "quoted": F.col("before").rlike("[\"'`]$"),
        "in_url": F.col("before").rlike(URL_PASSWORD),
        "issued_form": F.col("candidate").rlike(CERTAIN_SECRETS),
    }
    return [values[name].cast("double").alias(name) for name in FEATURES]


def label_by_form(candidates: DataFrame) -> DataFrame:
    """The candidates whose form settles what they are, with ``label`` 0 or 1."""
    secret = F.col("candidate").rlike(CERTAIN_SECRETS) | F.col("before").rlike(ASSIGNED_VALUE) \
        | F.col("before").rlike(URL_PASSWORD)
    harmless = F.col("candidate").rlike(CERTAINLY_HARMLESS)
    return candidates.withColumn("label", F.when(F.col("candidate").rlike(PLACEHOLDER), 0.0) \
        .when(secret, 1.0).when(harmless, 0.0)) \
        .where("label IS NOT NULL")


def fit_forest(labelled: DataFrame, per_label: int = FINDINGS_PER_LABEL) -> PipelineModel | None:
    """A forest on at most ``per_label`` distinct findings of each label.

    None if the findings do not have both labels."""
    distinct = labelled.dropDuplicates(["candidate"]).withColumn("place", F.xxhash64("candidate"))
    sample = None
    for label in (0.0, 1.0):
        part = distinct.where(F.col("label") == label).orderBy("place", "candidate") \
            .limit(per_label).select("label", *FEATURES)
        sample = part if sample is None else sample.unionByName(part)
    sample = materialize(sample, "labelled_findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES,
                                    maxDepth=DEPTH, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            forest]).fit(sample)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Candidates with ``score``, the forest's probability of a secret.

    ``labelled`` are findings with a ``label``, in the form of
    ``find_candidates``; by default those of ``docs`` that their form settles.
    Without both labels there is nothing to learn and the score is NULL.
    """
    candidates = materialize(find_candidates(docs, id_col, text_col, path_col), "candidates")
    forest = fit_forest(label_by_form(candidates) if labelled is None else labelled)
    if forest is None:
        return candidates.withColumn("score", F.lit(None).cast("double"))
    scored = forest.transform(candidates)
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with its verdict; the secret itself is
    given only as a digest."""
    return scan_secrets(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "position", "places", F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"), "score",
        (F.col("score") >= THRESHOLD).alias("is_secret"))
