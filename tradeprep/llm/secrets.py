"""Find secrets in texts and drop false findings with a random forest.

Candidates are runs of 16 or more key-like characters with a digit, access key
ids, and values of any length and characters that are assigned to a name such as
``password`` or stand in quotes after it.  A quoted value ends at its quote, any
other at a space, at the next assignment, or before closing marks.  Each gets its
length, character kinds and the transitions between them, how much of it
dictionary words cover, hints in the path of its text, and hints in the words
beside it.  A random forest learns from labelled findings which candidates are
secrets.  Everything runs on built-in column functions and Spark's own forest.

Null and empty texts have no candidates; a null path gives no hints; a candidate
that occurs several times is a finding each time.  If the labelled findings are
all of one kind, every candidate gets their share of secrets (0.5 without any).
The secrets themselves are not returned, only their digest and place.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many labelled findings are used, chosen by hash.
FIT_ROWS = 20000
NEARBY = 60
_RUN = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
_KEY_ID = "(?<![A-Za-z0-9+/_-])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9+/_-])"
_NAME = "(?i:key|token|secret|pass|pwd|credential|auth(?!ors?\\b))[A-Za-z0-9_.-]{0,30}[\"'`]?"
#: Short looks back come first, as they rule out most places at little cost.
_ASSIGNED = f"(?<=[=:>][ \\t]{{0,2}})(?<={_NAME}\\]?[ \\t]{{0,2}}[=:]{{1,3}}>?[ \\t]{{0,2}})(?![=:>\"'`\\s])"
_BARE = "(?:(?i:bearer|basic)[ ](?!%s))?+(?:(?![,;&][\"'`]?[A-Za-z0-9_.-]{1,40}[\"'`]?[=:])(?![.,;)\\]}\"'`]{1,4}(?:\\s|$))\\S)++" % _RUN
_QUOTED = [
    f"(?<=[ \\t=:>(,\\[{{]{q})(?<={_NAME}[^\\n\"'`]{{0,20}}{q})(?:[^\\s{q}]++|(?<=[=:>][ \\t]{{0,2}}{q})(?:(?!{_RUN})[^\\n{q}])++)(?={q})" for q in "\"'`"
]
CANDIDATE = f"(?<=[\"'`=:> \\t])(?:{'|'.join([*_QUOTED, _ASSIGNED + _BARE])})|{_RUN}|{_KEY_ID}"

#: Words that names, paths and sample values are made of.
DICTIONARY = (
    "access admin alpha article asset backup beta build cache chapter class client code common config content copy data date default demo "
    "design detail document download draft dummy edit error event example field file final folder format group header home image index "
    "item label large layout list local login main master media menu model module month name number option order page part photo plain "
    "post press print product profile public report result sample script search section server service session shop simple small source "
    "static status store string style table target template test text theme thumb title update upload user value version video view week"
).split()

_HINTS = {
    "asked_before": ("before", "(?i)(key|token|secret|passw|pwd|auth|credential|bearer|private)[^\\n]{0,20}$"),
    "other_before": ("before", "(?i)(commit|sha-?[0-9]*|md5|digest|checksum|hash|card|isbn|order|phone|https?:|uuid)[^\\n]{0,12}$"),
    "assigned": ("before", "[=:]\\s*[\"'`]?$"),
    "quoted": ("after", "^[\"'`]"),
    "in_address": ("after", "^[.@][A-Za-z0-9]"),
    "test_path": ("path", "(?i)(test|example|sample|fixture|mock|doc)"),
    "settings_path": ("path", "(?i)([.]env|[.]ya?ml|[.]ini|[.]conf|settings|secret)"),
    "hexadecimal": ("candidate", "^([0-9a-f]+|[0-9A-F]+)$"),
    "only_digits": ("candidate", "^[0-9]+$"),
}
_TRANSITIONS = {
    "letter_digit": "[A-Za-z](?=[0-9])",
    "digit_letter": "[0-9](?=[A-Za-z])",
    "lower_upper": "[a-z](?=[A-Z])",
    "upper_lower": "[A-Z](?=[a-z])",
    "joined": "[+/_-]",
    "digits": "[0-9]",
    "capitals": "[A-Z]",
}


def find_candidates(docs: DataFrame) -> DataFrame:
    """Candidates of every text (``doc_id``, ``path``, ``text``) with their number
    (``place``, from 0) and up to ``NEARBY`` characters on both sides."""
    pattern = F.lit(CANDIDATE)
    split = docs.select("doc_id", "path", F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"), F.split("text", CANDIDATE, -1).alias("between"))

    def described(candidate: Column, place: Column) -> Column:
        before, after = F.get("between", place), F.get("between", place + 1)
        return F.struct(place.alias("place"), candidate.alias("candidate"), F.right(before, F.lit(NEARBY)).alias("before"), F.left(after, F.lit(NEARBY)).alias("after"))

    return split.where(F.size("found") > 0).select("doc_id", "path", F.inline(F.transform("found", described)))


def _with_features(findings: DataFrame) -> tuple[DataFrame, list[str]]:
    length = F.length("candidate")
    plain = F.regexp_replace(F.lower("candidate"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    features = {
        "length": length,
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "dictionary": 1 - F.length(plain) / length,
        **{name: F.regexp_count("candidate", F.lit(p)) / length for name, p in _TRANSITIONS.items()},
        **{name: F.coalesce(F.col(c).rlike(p), F.lit(False)) for name, (c, p) in _HINTS.items()},
    }
    names = [f"_{name}" for name in features]
    return findings.withColumns({n: c.cast("double") for n, c in zip(names, features.values())}), names


def scan_secrets(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` (``doc_id``, ``path``, ``text``) with its
    ``probability`` of being a secret, learnt from ``labelled`` findings
    (``candidate``, ``before``, ``after``, ``path``, ``is_secret``)."""
    usable = labelled.where("candidate <> '' and is_secret is not null").orderBy(F.xxhash64("candidate", "before", "after"), "candidate").limit(FIT_ROWS)
    known, names = _with_features(usable.withColumn("label", F.col("is_secret").cast("double")))
    known = known.select("label", *names).cache()
    kinds = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    found, _ = _with_features(find_candidates(docs))
    if len(kinds) < 2:
        scored = found.withColumn("probability", F.lit(next(iter(kinds), 0.5)))
    else:
        vector = VectorAssembler(inputCols=names, outputCol="_features")
        forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=30, maxDepth=8, seed=11)
        model = forest.setProbabilityCol("_probability").fit(vector.transform(known))
        scored = model.transform(vector.transform(found)).withColumn("probability", vector_to_array("_probability")[1])
    known.unpersist()
    return scored.select(
        "doc_id", "place", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"), "probability", (F.col("probability") >= threshold).alias("is_secret")
    )
