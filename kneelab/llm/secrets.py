"""Secret scan: long tokens and assigned values judged by a random forest.

Candidates are tokens of 16 or more key characters, and values of any length
that are assigned to a credential, whatever the spacing. The forest sees their
length, character transitions, dictionary coverage (how much of a token is made of
words that the corpus uses), the path a text comes from and whether the words
around speak of access. It learns from labelled findings to tell false positives.
``labelled_findings`` takes them from the corpus: issuer prefixes and values
assigned to a credential are secrets, placeholders and tokens without digits are
not. What is labelled keeps its label; the forest decides about the rest.

Null and empty texts have no candidates. Without labels of both kinds no forest can
be fitted, and only labelled secrets count. Repeated rows share their findings. An
empty table gives an empty result. Tables may have any other columns. A very long text is
read once, whatever its number of secrets.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kneelab.llm.words import word_counts
from kneelab.session import materialize

TOKEN = "[A-Za-z0-9+/_-]{16,}"
#: The end of a credential's name and the sign that assigns its value, or the word before an access token in a header.
NAME, SIGN = "(?i:(?<!mon|tur|don|hoc|joc)key|token|secret|passphrase|password|passwd|pwd|credentials?)", r"[\"']?[ \t]*(?:=>|:=|==?|:)[ \t]*"
ASSIGNED = rf"(?=[bckpstBCKPST])(?:{NAME}{SIGN}|\b(?i:bearer)[ \t]+)"  # the first look is cheap and fails almost everywhere
VALUE = r"(?:\"[^\"\n]+\"|'[^'\n]+'|[^\s\"'<>,;]*[^\s\"'<>,;.!?:)])"
#: A long token starts where no token character stands before it, and is no name that a value is assigned to.
CANDIDATE = rf"{ASSIGNED}{VALUE}|(?<![A-Za-z0-9+/_-]){TOKEN}+(?<!{NAME}(?={SIGN}))"
PLACEHOLDER = r"(?i)your[_-]|example|placeholder|change.?me|[_-]here$|x{4,}|[*]{3,}|^[$][{(]|^[{]"
ISSUER = r"^(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abps]-[A-Za-z0-9-]{10,})$"
ACCESS = r"(?i)\b(?:auth\w*|login|log in|access|credentials?|sign in|api|aws|ssh|vault)\b"
FEATURES = ["size", "changes", "known_words", "test_path", "access_words"]
TRAIN_ROWS, NEARBY, KNOWN_FROM = 20_000, 60, 3


def text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(text))


def pieces(docs: DataFrame) -> DataFrame:
    """Candidates of every text in order: (..., number, hit, start of the hit, before and after: the text around).

    One pass over a text sets marks around its candidates; it is then cut at the marks.
    """
    marked = F.regexp_replace(F.translate("text", "\x01\x02", "??"), f"({CANDIDATE})", "\x01$1\x02")
    own = [c for c in docs.columns if c != "text"]
    # the outer form keeps Spark from making the pieces twice, once to see whether there are any
    d = docs.where(F.col("text").rlike(CANDIDATE)).select(*own, F.posexplode_outer(F.split(marked, "\x01")).alias("number", "piece"))
    hit = F.when(F.col("number") > 0, F.substring_index("piece", "\x02", 1)).otherwise("")
    gap = F.substring_index("piece", "\x02", -1)
    d = d.select(*own, (F.col("number") - 1).alias("number"), hit.alias("hit"), F.length(gap).alias("gap"),
                 F.left(gap, F.lit(NEARBY)).alias("after"), F.right(gap, F.lit(NEARBY)).alias("last"))
    d = materialize(docs.sparkSession, d.distinct(), "secret_candidates")
    text = Window.partitionBy(*own).orderBy("number")
    start = F.sum(F.length("hit") + F.col("gap")).over(text.rowsBetween(Window.unboundedPreceding, -1))
    return d.withColumns({"before": F.lag("last").over(text), "start": start}).where("number >= 0").drop("gap", "last")


def lead(hit: Column) -> Column:
    """What stands before the value in a candidate: the assignment with its quotation mark, or nothing."""
    return F.regexp_extract(hit, f"^{ASSIGNED}[\"']?", 0)


def value(hit: Column) -> Column:
    start = lead(hit)
    return F.substring(hit, F.length(start) + 1, F.length(hit) - F.length(start) - start.rlike("[=: \t>][\"']$").cast("int"))


def known_share(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """(token, known_words): share of each different token covered by words that stand in the texts ``KNOWN_FROM`` times or more."""
    parts = tokens.select("token", F.explode(F.regexp_extract_all("token", F.lit("([A-Z]?[a-z]{2,}|[A-Z]{3,})"))).alias("part")).select(
        "token", F.lower("part").alias("word"))
    wanted = materialize(docs.sparkSession, parts.select("word").distinct(), "secret_words")
    known = word_counts(docs, wanted).where(F.col("total") >= KNOWN_FROM).select("word")
    return parts.join(known, "word").groupBy("token").agg((F.sum(F.length("word")) / F.first(F.length("token"))).alias("known_words"))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate of ``docs`` (doc_id, text, source), with its place and features.

    ``number`` counts the candidates of a text from 0; ``start`` and ``end`` are those of the value.
    """
    d = pieces(docs.select("doc_id", text_key().alias("key"), F.coalesce("source", F.lit("")).alias("path"), "text"))
    d = d.withColumns({"token": value(F.col("hit")), "assigned": lead(F.col("hit")) != "", "start": F.col("start") + F.length(lead(F.col("hit")))})
    size = F.length("token")
    return d.join(known_share(docs, d.select("token").distinct()), "token", "left").select(
        "doc_id", "key", "path", "number", "token", "assigned", "start", (F.col("start") + size).alias("end"),
        *[c.cast("double").alias(n) for c, n in zip([
            size, F.regexp_count("token", F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / size, F.coalesce("known_words", F.lit(0.0)),
            F.col("path").rlike("(?i)test|example|fixture"), F.concat_ws(" ", "before", "after").rlike(ACCESS)], FEATURES, strict=True)])


def labelled_findings(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 for certain secrets, 0 for placeholders and plain words, NULL for the rest."""
    odd = F.col("token").rlike(rf"^(?=.*[0-9]){TOKEN}$|[^\p{{L}}\s_.()\[\]-]")  # more than words
    return found.withColumn("label", F.when(F.col("token").rlike(PLACEHOLDER), 0.0).when(
        F.col("token").rlike(ISSUER) | F.col("assigned") & odd, 1.0).when(~F.col("token").rlike("[0-9]"), 0.0))


def scan(labelled: DataFrame) -> DataFrame:
    """``labelled`` candidates with ``is_secret``; the forest is fitted on about ``TRAIN_ROWS`` rows of each label."""
    sizes = dict(labelled.where("label is not null").groupBy("label").count().collect())
    certain = F.col("label") == 1
    if len(sizes) < 2:
        return labelled.withColumn("is_secret", F.coalesce(certain, F.lit(False)))
    share = F.when(certain, TRAIN_ROWS / sizes[1.0]).otherwise(TRAIN_ROWS / sizes[0.0])
    rows = labelled.where("label is not null").where(F.pmod(F.xxhash64("token", "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(vectors.transform(rows))
    return forest.transform(vectors.transform(labelled)).withColumn("is_secret", F.coalesce(certain, F.col("prediction") == 1)).select(
        *labelled.columns, "is_secret")


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate of ``docs`` and whether it is a secret."""
    return scan(materialize(docs.sparkSession, labelled_findings(candidates(docs)), "secret_findings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of every document and whether it is a secret, without the secrets themselves."""
    return findings(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "start", "end", "assigned", *FEATURES, "is_secret")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; other rows are unchanged.

    A long token that is a secret in one place is masked in every place of its
    text, other values only where they are assigned.
    """
    found = findings(docs).groupBy("key", "path", "number", "token").agg(F.max("is_secret").alias("hidden"))
    everywhere = F.max("hidden").over(Window.partitionBy("key", "path", "token"))
    found = found.withColumn("hidden", F.when(F.col("token").rlike(f"^{TOKEN}$"), everywhere).otherwise(F.col("hidden")))
    marks = found.groupBy("key", "path").agg(F.array_sort(F.collect_list(F.struct("number", "hidden"))).alias("marks"))
    marks = marks.where(F.exists("marks", lambda m: m["hidden"]))

    def masked(hit: Column, number: Column) -> Column:
        start = lead(hit)
        return F.when(F.get("s.marks", number)["hidden"], F.concat(start, F.lit("[secret]"), F.regexp_extract(start, "[=: \t>]([\"'])$", 1))).otherwise(hit)

    text = F.col("d.text")
    hits = F.transform(F.regexp_extract_all(text, F.lit(f"({CANDIDATE})")), masked)
    whole = F.array_join(F.zip_with(F.split(text, CANDIDATE), hits, lambda g, h: F.concat(g, F.coalesce(h, F.lit("")))), "")
    own = (text_key("d.text") == F.col("s.key")) & (F.coalesce("d.source", F.lit("")) == F.col("s.path"))
    return docs.alias("d").join(marks.alias("s"), own, "left").select(*[
        F.when(F.col("s.key").isNull(), text).otherwise(whole).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
