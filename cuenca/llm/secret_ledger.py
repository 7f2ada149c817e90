"""Find credentials in texts, scanning every distinct content once per rule version.

A ledger table records, for each content hash and rule version, what was found there.
A run scans only contents that the ledger lacks and then joins the findings back to
every row that holds the content, so copies and unchanged history cost no scan.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.sources.workspace import fresh_path

# Change this whenever a rule below changes: every content is then scanned again.
RULE_VERSION = "1"

# Kinds in order. A match whose measured part is shorter than the limit is dropped.
KINDS = ("assign", "access", "hex", "pem", "url")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_VALUE = 8
# A keyword must be followed closely by a separator: texts without this pair need no closer look.
_KEYWORD = re.compile(r"(?:word|passwd|secret|token|key)[\"' ]*[:=]", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
_URL = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,200}@")

FINDINGS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)

LEDGER = T.StructType(
    [T.StructField("content", T.BinaryType()), T.StructField("rule_version", T.StringType()), T.StructField("findings", FINDINGS)]
)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start and then kind.

    Matches of one kind never overlap: ``assign`` is a named value of 8 characters or
    more, ``access`` a cloud access key id of 16 or more, ``hex`` a lower-case
    hexadecimal run of 32 or more, ``pem`` the header of a private key and ``url`` an
    address with a user and password. Null and empty texts have none.
    """
    if not text:
        return []
    found = []
    if _KEYWORD.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _ASSIGN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "-----BEGIN " in text:
        found += [("pem", *m.span()) for m in _PEM.finditer(text)]
    if "://" in text:
        found += [("url", *m.span()) for m in _URL.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


@F.pandas_udf(FINDINGS)
def _scan(texts: pd.Series) -> pd.Series:
    return texts.map(find_secrets)


def content_id(text) -> F.Column:
    """Hash that names a content; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_contents(docs: DataFrame, ledger: DataFrame | None, version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows (``content, rule_version, findings``) for contents of ``docs`` not yet in ``ledger``."""
    texts = docs.select(content_id(F.col("text")).alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        texts = texts.join(ledger.where(F.col("rule_version") == version).select("content"), "content", "left_anti")
    return texts.dropDuplicates(["content"]).select("content", F.lit(version).alias("rule_version"), _scan("text").alias("findings"))


def update_ledger(docs: DataFrame, ledger_path: str | None = None, version: str = RULE_VERSION) -> DataFrame:
    """Scan what is new in ``docs``, append it to the ledger at ``ledger_path`` and return the ledger.

    Without a path, the run keeps a ledger of its own in the shared work folder. A run
    that stops before its write ends leaves the ledger as it was; one that repeats
    finds nothing new.
    """
    spark = docs.sparkSession
    path, known = ledger_path or fresh_path(spark, "secret_ledger"), None
    if ledger_path:
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)  # the first run starts the ledger
        known = spark.read.schema(LEDGER).parquet(path)
    scan_new_contents(docs, known, version).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path).where(F.col("rule_version") == version)


def with_findings(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the ``secret_findings`` recorded for its content.

    The content is named by a ``content`` column if there is one, or else by the ``text``.
    Only contents with findings are joined, so a clean text that many rows share gathers
    nothing. A content that two runs recorded at once counts once, and a ``secret_findings`` column
    of ``docs`` is replaced.
    """
    found = ledger.where(F.size("findings") > 0).select(
        F.col("content").alias("secret_content"), F.col("findings").alias("secret_findings")
    ).dropDuplicates(["secret_content"])
    docs = docs.drop("secret_findings")
    joined = docs.join(found, (docs["content"] if "text" not in docs.columns else content_id(docs["text"])) == found["secret_content"], "left")
    return joined.withColumn("secret_findings", F.coalesce("secret_findings", F.array().cast(FINDINGS))).drop("secret_content")


def masked(text, findings) -> F.Column:
    """``text`` with every finding replaced by ``[SECRET]``; overlapping findings by one."""
    start = F.aggregate(
        findings,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("end")),
        lambda a, f: F.when(f["start"] >= a["end"], F.struct(
            F.concat(a["done"], F.substring(text, a["end"] + 1, f["start"] - a["end"]), F.lit("[SECRET]")).alias("done"),
            f["end"].alias("end"),
        )).otherwise(F.struct(a["done"].alias("done"), F.greatest(a["end"], f["end"]).alias("end"))),
        lambda a: F.concat(a["done"], F.substring(text, a["end"] + 1, F.length(text))),
    )
    return F.when(F.size(findings) > 0, start).otherwise(text)
