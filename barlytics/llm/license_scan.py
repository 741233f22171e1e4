"""Find the licence of every file in a source tree.

The passages of a file that speak of licences, and licence files also as a whole, are
compared with licence texts, headers and notices by the cosine of their TF-IDF vectors. A
file without a licence of its own inherits that of the nearest directory above it with a
licence file.

Null texts have no licence, files without a path inherit nothing, and repeated rows are
judged alike. Rows with a null doc_id are judged by their text but inherit by path like
others. An empty table gives an empty result; columns other than doc_id, path and text are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.license_texts import TEMPLATES
from barlytics.llm.text import saved, words

SPEAKS = r"(?i)licen[sc]e|copyright|creative commons|redistribution"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
# Signs that begin the lines of comments.
COMMENT = r"(?m)^[\x20\t]*(//|#|\*|/\*|--|;)+"
# Words of no template tell little: they are names, years and the text around a notice.
UNKNOWN = 0.5


def terms(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, term and how often it occurs, with letters lowered and marks removed."""
    plain = F.regexp_replace(F.lower(F.col(text)), r"[^\w.\s-]|\.(?=\s|$)", " ")
    return texts.select(key, F.explode(words(plain)).alias("term")).groupBy(key, "term").agg(F.count("*").alias("times"))


def passages(text: Column) -> Column:
    """The lines that speak of licences, each with up to two lines around it while these are as short as those of a header."""
    lines = F.split(F.regexp_replace(text, COMMENT, ""), "\n")
    speaks = F.transform(lines, lambda x: x.rlike(SPEAKS))
    near = lambda i: F.exists(F.slice(speaks, F.greatest(i - 1, F.lit(1)), 5), lambda x: x)
    return F.array_join(F.filter(lines, lambda x, i: x.rlike(SPEAKS) | (near(i) & (F.length(x) <= 80))), "\n")


def own_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.5) -> DataFrame:
    """Files with a licence of their own: doc_id, path, license and similarity.

    Equal passages are compared once, however many files have them.
    """
    whole = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    told = files.where(F.col("text").rlike(SPEAKS))
    lines = F.array_join(F.filter(F.split("text", "\n"), lambda x: x.rlike(SPEAKS)), "\n")
    told_by = [lines, passages(F.col("text"))]
    notices = F.array_distinct(F.when(whole, F.array("text", *told_by)).otherwise(F.array(*told_by)))
    marked = saved(told.select("doc_id", "path", F.explode(notices).alias("notice")))
    distinct = marked.groupBy("notice").count().withColumn("id", F.xxhash64("notice"))
    known = files.sparkSession.createDataFrame(
        [(n, name, text) for n, (name, text) in enumerate(templates)], "template int, license string, notice string")
    names, known = known.select("template", "license"), terms(known, "template", "notice")
    # Terms of few templates tell licences apart.
    idf = known.groupBy("term").agg((F.log(F.lit(1.0 + len(templates)) / F.count("*")) + 0.1).alias("idf"))
    found = saved(terms(distinct, "id", "notice").join(F.broadcast(idf), "term", "left").withColumn(
        "w", F.sqrt("times") * F.coalesce("idf", F.lit(UNKNOWN))))
    known = known.join(idf, "term").withColumn("v", F.sqrt("times") * F.col("idf"))
    length = lambda rows, key, w, name: rows.groupBy(key).agg(F.sqrt(F.sum(F.col(w) * F.col(w))).alias(name))
    dots = found.join(F.broadcast(known.select("template", "term", "v")), "term").groupBy("id", "template").agg(
        F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(length(found, "id", "w", "a"), "id").join(F.broadcast(length(known, "template", "v", "b").join(names, "template")), "template")
    scored = scored.withColumn("similarity", F.col("dot") / F.col("a") / F.col("b")).where(F.col("similarity") >= threshold)
    best = scored.groupBy("id").agg(F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license")).alias("best"))
    judged = marked.withColumn("id", F.xxhash64("notice")).join(best, "id").groupBy("doc_id", "path")
    return judged.agg(F.max_by("best", F.struct("best.similarity", "best.license")).alias("best")).select("doc_id", "path", "best.*")


def file_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Per file: doc_id, path, license (null when none applies) and the path it comes from.

    ``templates`` are pairs of a licence name and a text by which it is recognised.
    """
    own = saved(own_licenses(files, templates))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.max_by(F.struct("license", F.col("path").alias("from_path")), F.struct("similarity", "path")).alias("given"))
    # Every directory above a file, from its own to the root. Files of a directory share them.
    directories = files.where("path is not null").select(folder.alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    nearest = directories.select("directory", F.inline(above)).join(folders, "folder").groupBy("directory").agg(F.max_by("given", "depth").alias("given"))
    mine = own.groupBy("doc_id", "path").agg(F.max_by(F.struct("license", F.col("path").alias("from_path")), F.struct("similarity", "license")).alias("mine"))
    mine = mine.withColumnsRenamed({"doc_id": "_id", "path": "_path"})
    rows = files.select("doc_id", "path", folder.alias("directory"))
    rows = rows.join(mine, rows["doc_id"].eqNullSafe(mine["_id"]) & rows["path"].eqNullSafe(mine["_path"]), "left")
    chosen = F.coalesce("mine", "given")
    return rows.join(nearest, "directory", "left").select(
        "doc_id", "path", chosen["license"].alias("license"), chosen["from_path"].alias("from_path"))
