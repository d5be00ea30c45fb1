"""Find credentials in texts and tell live-looking ones from examples that everybody copies.

Fixed patterns find assignments, access keys and long hexadecimal strings.  Other opaque tokens are
only candidates: each is hashed, and the whole corpus says how many owners and repositories hold
the same one.  A token of one or two owners looks live and is reported; one that many owners
share is a documentation example.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.llm.arrays import chunks
from reefscore.llm.native import count_kind
from reefscore.sources.workspace import materialize

KINDS = ("assign", "access", "hex", "opaque")
#: A token in the hands of more owners than this is an example.
LIVE_OWNERS = 2
#: Bits per character; English words run below 3.5, random letters and digits above 4.
MIN_ENTROPY = 3.8

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def _entropy(token: str) -> float:
    return -sum(n / len(token) * log2(n / len(token)) for n in Counter(token).values())


def _opaque(token: str) -> bool:
    kinds = (any(map(str.isdigit, token)), any(map(str.isupper, token)), any(map(str.islower, token)))
    return all(kinds) and _entropy(token) >= MIN_ENTROPY


def text_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every pattern match and opaque candidate, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = [(s, e) for s, _, e, _ in found]
    for m in _OPAQUE.finditer(text):
        if _opaque(m[0]) and not any(s < m.end() and m.start() < e for s, e in taken):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    for rows, _, _ in chunks(batches):
        spans, digests = [], []
        for text in rows.column("text").to_pylist():
            found = text_spans(text or "")
            base = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in found if k < 3)
            digests.append(sha256(base.encode()).hexdigest())
            spans.append([
                (s, k, e, int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True))
                for s, k, e, value in found
            ])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("owner"), rows.column("repository"), pa.array(digests), pa.array(spans, pa.list_(place))],
            names=["doc_id", "owner", "repository", "base_sha256", "spans"],
        )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text and the two columns named).

    Returns the pattern counts and digest, ``spans`` with live-looking opaque tokens added, and how
    many of the row's secrets look live (``n_live``) or are widely copied (``n_examples``).  A null
    text has none; a null owner or repository counts as one more owner or repository; repeated
    rows are reported each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select(
        "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), "text"
    )
    schema = f"doc_id {kind}, owner string, repository string, base_sha256 string, spans {SPANS}"
    scanned = materialize(
        columns.mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id()), "secret-spans"
    )
    spans = scanned.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
    holders = (
        spans.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        spans.withColumn("value", F.col("span.value")).join(holders, "value").groupBy("row").agg(
            F.count_if(F.col("owners") <= LIVE_OWNERS).alias("n_live"),
            F.count_if(F.col("owners") > LIVE_OWNERS).alias("n_examples"),
            F.max("repositories").alias("most_repositories"),
            F.sort_array(F.collect_list(F.when((F.col("span.kind") < 3) | (F.col("owners") <= LIVE_OWNERS), F.col("span")))).alias("kept"),
        )
    )
    names = F.array(*map(F.lit, KINDS))
    text = F.array_join(F.transform("kept", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counts = [count_kind(F.col("spans"), k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return scanned.join(judged, "row", "left").select(
        "doc_id", *counts, "base_sha256", F.coalesce(text, F.lit("")).alias("spans"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_examples", "most_repositories")],
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, sources being the owners and documents their repositories."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
