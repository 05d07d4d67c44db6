"""Finding secrets in texts, with a random forest that removes false positives.

Any long run of letters, digits and a few signs that has a digit is a
candidate, and so is any value assigned to a secret's name, the body of a
private key and the password in a url. The forest judges candidates by their
length, their changes between characters, the words in them, their path and
neighbouring words. Which words and which successions of letters are usual is
learned from all texts. The forest is trained from labelled findings.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.session import staged

#: Words that name a secret, and words that name other long values.
SECRET_NAME = r"(?i:token(?!s\b)|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|credential|auth(?!ors?\b))"
SECRET_WORDS = SECRET_NAME + r"[^\s]*[^\p{L}\p{N}]*(?i:(?:bearer|basic)\s+)?$"
OTHER_WORDS = r"(?i)(sha|md5|commit|checksum|digest|uuid|version|order|card|phone|account|iban|isbn)[^\s]*[^\p{L}\p{N}]*$"
ASSIGNED = r"""[:=]\s*["'`]?(?i:(?:bearer|basic)\s+)?$"""
#: A value assigned to a secret's name: up to its closing quote, or to white space without the punctuation before it.
NAMED = (r"""(?<=[:=\s"'`])(?<=[:=]\s{0,3}["'`]?(?i:(?:bearer|basic)\s)?)"""
         r"(?<=" + SECRET_NAME + r"""[\w.-]{0,30}["'`]?\s{0,3}[:=]{1,2}\s{0,3}["'`]?(?i:(?:bearer|basic)\s)?)(?!(?i:bearer|basic)\s)"""
         r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')|(?<=`)[^`\n]++(?=`)"""
         r"""|[^\s"'`<>&:=][^\s"'`<>&]*(?<![.,;)\]}]))""")
#: Beginnings of values that are credentials wherever they stand.
KNOWN = r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|sk[-_][A-Za-z0-9_-]{20}|AIza|eyJ)"
#: What stands before the body of a private key, and before the password of a url.
KEY_START = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY-----"
URL_USER = r"://[^\s/:@]{0,64}:"
#: The body may have headers with single hyphens. Both need their end: the closing line, or the @ before the host.
ENCLOSED = (r"(?<=KEY-----)(?<=" + KEY_START + r")[^-]++(?:-(?!----)[^-]*+)*+(?=-----END )"
            r"|(?<=:)(?<=" + URL_USER + r")[^\s/:@<>{}$\"'`]++(?=@)")
#: Padding counts only at the end, so that a name and = before a value are not part of it.
CANDIDATE = (ENCLOSED + "|" + NAMED + r"|(?<![A-Za-z0-9+/_-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9+/_=-])"
             r"|(?=[A-Za-z+/_-]*[0-9])(?:[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
             r"|(?:[A-Za-z0-9+/_-]{15}=|[A-Za-z0-9+/_-]{14}==)(?![A-Za-z0-9+/_=-])))")
#: Words of values that only stand for a secret.
PLACEHOLDER = r"(?i)(example|sample|test|dummy|your|image|file|page|index|data|user|name|the|and|ing|tion|ment)"
#: Words of the texts, and the parts of a candidate that may be words.
WORD = r"(?<![\p{L}\p{N}])[a-z]{3,20}(?![\p{L}\p{N}])"
PART = "[A-Z]?[a-z]{2,19}|[A-Z]{3,20}"
#: A word belongs to the dictionary if one of so many documents has it, and at least two do.
RARE = 100_000
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|doc)"
#: Most labelled findings that the forest is trained on.
LABELLED = 50_000
MASK = "[SECRET]"


def _row(path: str) -> Column:
    """Tells rows apart by all that a verdict depends on."""
    return F.struct("doc_id", F.col(path).alias("path"), F.xxhash64("text").alias("text_hash"))


def dictionary(docs: DataFrame) -> DataFrame:
    """(word, documents) for the words of all texts that aren't too rare."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("documents")).where(
        (F.col("documents") > 1) & (F.col("documents") * RARE >= docs.count()))


def _successions(words: DataFrame) -> list[float]:
    """Log probability of every letter a-z after every other, the first letter's 26 followers first."""
    code = F.transform(F.split("word", ""), lambda c: F.ascii(c) - 97)
    pairs = F.zip_with(F.slice(code, F.lit(1), F.size(code) - 1), F.slice(code, F.lit(2), F.size(code) - 1), lambda a, b: a * 26 + b)
    seen = dict(words.select("documents", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("documents")).collect())
    counts = [[seen.get(a * 26 + b, 0) + 1 for b in range(26)] for a in range(26)]
    return [math.log(n / sum(row)) for row in counts for n in row]


def _with_language(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with two more features: how much of a value is dictionary words, and how usual its successions of letters are.

    A value without two neighbouring letters counts as one of random letters.
    """
    values = found.select("value").distinct()
    parts = values.select("value", F.explode(F.regexp_extract_all("value", F.lit(PART), F.lit(0))).alias("part"))
    covered = parts.join(words, F.lower("part") == F.col("word")).groupBy("value").agg(F.sum(F.char_length("part")).alias("covered"))
    code = F.transform(F.split(F.lower("value"), ""), lambda c: F.when(c.rlike("^[a-z]$"), F.ascii(c) - 97))
    pairs = F.filter(F.zip_with(code, F.slice(code, F.lit(2), F.size(code)), lambda a, b: a * 26 + b), lambda p: p.isNotNull())
    known = F.lit(_successions(words))
    usual = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.get(known, p)) / F.nullif(F.size(pairs), F.lit(0))
    return found.join(covered, "value", "left").select("row", "position", "value", F.struct(
        "features.*", (F.coalesce("covered", F.lit(0)) / F.char_length("value")).alias("dictionary"),
        F.coalesce(usual, F.lit(-math.log(26))).alias("transitions")).alias("features"))


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: its row, position among the text's candidates, and features."""
    found = docs.select(
        _row(path).alias("row"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"), "text",
    ).where(F.size("found") > 0)
    previous = F.concat(F.array(F.lit("")), "found")  # a long name before = can be a candidate itself
    around = F.zip_with(F.split("text", CANDIDATE, -1), previous, lambda part, value: F.struct(
        F.right(F.concat(value, part), F.lit(80)).alias("before"), F.left(part, F.lit(10)).alias("after")))
    each = found.select("row", F.posexplode(F.arrays_zip(
        F.col("found").alias("value"), around.alias("left"), F.slice(around, F.lit(2), F.size("found")).alias("right")
    )).alias("position", "c")).where("c.value IS NOT NULL").select(
        "row", "position", "c.value", F.col("c.left.before").alias("before"), F.col("c.right.after").alias("after"))
    value, length = F.col("value"), F.char_length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length, "digits": share("[0-9]"), "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "kind_changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"), "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "signs": share("[+/_=-]"), "placeholder": 1 - F.char_length(F.regexp_replace(value, PLACEHOLDER, "")) / length,
        "sample_path": F.coalesce(F.col("row.path").cast("string").rlike(SAMPLE_PATH), F.lit(False)),
        "secret_word": F.col("before").rlike(SECRET_WORDS), "other_word": F.col("before").rlike(OTHER_WORDS),
        "known_format": (value.rlike(KNOWN) & (length >= 16)) | F.col("before").rlike(f"(?:{KEY_START}|{URL_USER})$"),
        "assigned": F.col("before").rlike(ASSIGNED), "quoted": F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
    }
    shaped = each.select("row", "position", "value", F.struct(*[c.cast("double").alias(n) for n, c in features.items()]).alias("features"))
    return _with_language(staged(shaped, "secret-values"), staged(dictionary(docs), "dictionary"))


def labelled_by_assignment(found: DataFrame) -> DataFrame:
    """Labels for candidates where their neighbours leave little doubt.

    A value assigned to a name like token or password is a secret (1). One that
    is neither assigned nor near such a word is not (0), unless it has the
    format of a known credential. Others get no label.
    """
    f = "features."
    label = F.when((F.col(f + "assigned") == 1) & (F.col(f + "secret_word") == 1) & (F.col(f + "placeholder") < 0.3), 1.0).when(
        (F.col(f + "assigned") == 0) & (F.col(f + "secret_word") == 0) & (F.col(f + "known_format") == 0), 0.0)
    return found.select("row", "position", "features", label.alias("label")).where("label IS NOT NULL")


def judged(found: DataFrame, labelled: DataFrame, seed: int = 7) -> DataFrame:
    """``found`` with probability and is_secret.

    ``labelled`` has the features of candidates and their label, 1 or 0. A
    seeded choice of ``LABELLED`` rows trains the forest. Without labels of
    both kinds nothing can be learned, and every candidate counts as a secret.
    So does one in the format of a known credential, as these are too rare to
    be learned, unless it reads like a placeholder.
    """
    names = found.select("features.*").columns
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), "row", "position")).limit(LABELLED).select("features.*", "label")
    if sample.select("label").distinct().count() < 2:
        return found.withColumns({"probability": F.lit(1.0), "is_secret": F.lit(True)})
    vectors = VectorAssembler(inputCols=names, outputCol="vector")
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, seed=seed)
    model = forest.fit(vectors.transform(sample))
    scored = model.transform(vectors.transform(found.select("row", "position", "value", "features", "features.*")))
    known = (F.col("features.known_format") == 1) & (F.col("features.placeholder") < 0.3)
    probability = F.when(known, 1.0).otherwise(F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("row", "position", "value", "features", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))


def scanned(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in the column text of ``docs`` with its verdict.

    Without ``labelled`` findings, those whose neighbours leave little doubt
    serve as labels. Null and empty texts have no candidates; nulls elsewhere
    do no harm. Repeated rows repeat their findings.
    """
    found = staged(candidates(docs, path), "secret-candidates")
    return judged(found, labelled if labelled is not None else labelled_by_assignment(found))


def redacted(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in the column text replaced by a mask; all rows and columns stay."""
    secrets = scanned(docs, path, labelled).where("is_secret").groupBy(F.col("row").alias("secret_row")).agg(
        F.collect_set("position").alias("secret_positions"))
    held = F.transform(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda value, i: F.when(
        F.array_contains("secret_positions", i), F.lit(MASK)).otherwise(value))
    rebuilt = F.array_join(F.zip_with(
        F.split("text", CANDIDATE, -1), held, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    whole = docs.select(F.struct("*").alias("doc"), "text", _row(path).alias("text_row"))
    joined = whole.join(secrets, F.col("text_row") == F.col("secret_row"), "left")
    text = F.when(F.col("secret_positions").isNotNull(), rebuilt).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
