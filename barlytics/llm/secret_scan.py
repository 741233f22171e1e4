"""Find secrets in files and drop false alarms with a random forest.

Every long run of key characters is a candidate. The forest judges it by its length, the
transitions between its characters, how much of it a dictionary covers, the path of its
file and the word in front. It learns from labelled findings. The dictionary is made of
common words and of the words that several of the files use.

Null texts have no candidates; a null path counts as unknown. Repeated rows are judged
alike. Without labelled findings of both kinds no forest can be grown, and then every
candidate is reported with a null probability. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import saved, words

KEY = r"[A-Za-z0-9_+/=-]{16,}"
# The word in front, when only an assignment or quotes stand between.
CANDIDATE = rf"(?<![A-Za-z0-9_+/=-])(?:[A-Za-z_]+[\x20:=\x22']{{1,6}})?{KEY}"
LONGEST_WORD = 24
# Words that names in programs and settings are often made of.
NAME_WORDS = """
    a access add all an and api as auth be build by cache change check close code color config content create data database
    date default delete description directory entry error example false field file find first for from function get has hash
    id in index info input is it item just key length level lock long module my name new next node not null number object of
    offset on open or output parent password path private public query read remove request response result return root search
    secret select send server service session set setting size source start state status string table target task test text
    that the this time title to token true type update url user value variable version view was window with word write your
""".split()
# Letter groups that make up most words of English, German, French and Spanish.
GROUPS = "the|ing|and|tion|ent|her|for|tha|sch|ich|ein|der|che|ment|que|eau|les|ado|ción|aci|ar|er|en|on|an|re|in|at|es|or|ti|te"
CUES = "token|secret|key|password|passwd|pwd|auth|credential"
HARMLESS = "commit|sha|hash|checksum|digest|revision|uuid|example"
FEATURES = ["length", "changes", "digits", "usual_letters", "known_words", "cue", "harmless", "harmless_path"]


def findings(files: DataFrame) -> DataFrame:
    """One row per distinct candidate of a file: doc_id, path, ``before`` and ``candidate``."""
    found = files.select("doc_id", "path", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))).alias("hit"))
    return found.select("doc_id", "path", F.regexp_extract("hit", rf"^(?:([A-Za-z_]+)[\x20:=\x22']+)?({KEY})$", 1).alias("before"),
                        F.regexp_extract("hit", rf"{KEY}$", 0).alias("candidate"))


def parts(text: Column) -> Column:
    """The words that a name is made of: runs of letters, also where capitals begin new ones."""
    apart = F.regexp_replace(text, "([a-z])([A-Z])", "$1 $2")
    return F.filter(F.split(F.lower(apart), "[^a-z]+"), lambda w: w != "")


def dictionary(files: DataFrame, least: int = 3) -> DataFrame:
    """Common words, and all words that at least ``least`` files have in prose."""
    plain = F.filter(words(F.col("text")), lambda w: w.rlike(rf"^[A-Za-z]?[a-z]{{2,{LONGEST_WORD}}}[.,;:]?$"))
    used = files.select(F.explode(F.array_distinct(F.transform(plain, lambda w: F.lower(F.regexp_replace(w, "[.,;:]$", ""))))).alias("word"))
    common = files.sparkSession.createDataFrame([(w,) for w in NAME_WORDS], "word string")
    return saved(used.groupBy("word").count().where(F.col("count") >= least).select("word").union(common).distinct())


def with_coverage(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``known_words``, the share of a candidate's characters that lie in words of the dictionary."""
    pieces = found.select("candidate").distinct().select("candidate", F.explode(parts(F.col("candidate"))).alias("word"))
    covered = pieces.join(known, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("_letters"))
    share = F.coalesce(F.col("_letters"), F.lit(0)) / F.length(F.regexp_replace("candidate", "_", ""))
    return found.join(covered, "candidate", "left").withColumn("known_words", share).drop("_letters")


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    size = F.length("candidate")
    return with_coverage(found, known).withColumns({
        "length": size.cast("double"),
        "changes": F.regexp_count("candidate", F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")) / size,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / size,
        "usual_letters": 1 - F.length(F.regexp_replace(F.lower("candidate"), GROUPS, "")) / size,
        "cue": F.coalesce(F.lower("before"), F.lit("")).rlike(CUES).cast("double"),
        "harmless": F.coalesce(F.lower("before"), F.lit("")).rlike(HARMLESS).cast("double"),
        "harmless_path": F.coalesce(F.lower("path"), F.lit("")).rlike("test|example|changelog|lock").cast("double"),
    })


def train(labelled: DataFrame, known: DataFrame, trees: int = 40) -> RandomForestClassificationModel | None:
    """Fit the forest on all findings, which have a ``label`` of 0.0 or 1.0; None unless both labels occur."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(labelled.where("label is not null"), known))
    rows = saved(rows.select("features", "label"))  # fitting reads the rows several times
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, featureSubsetStrategy="onethird").fit(rows)


def find_secrets(files: DataFrame, model: RandomForestClassificationModel | None, known: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, with their probability."""
    found = findings(files)
    if model is None:
        return found.withColumn("probability", F.lit(None).cast("double"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found, known))
    judged = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= threshold).select("doc_id", "path", "before", "candidate", "probability")
